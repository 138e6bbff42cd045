"""DuckDB reference SQL for the queries in ``profiles``."""

from telegrid.plans.shared_sql import CLEANED, build_query

_GAPS = """
gaps AS (
    SELECT channel_id, row_number() OVER by_time - 1 AS sample_no, ts,
           (epoch_us(ts) - epoch_us(lag(ts) OVER by_time)) / 1e6 AS gap_seconds
    FROM telemetry WHERE ts IS NOT NULL
    WINDOW by_time AS (PARTITION BY channel_id ORDER BY ts)
    QUALIFY sample_no > 0)"""

CHANNEL_PROFILE = build_query(
    """
found AS (
    SELECT channel_id, (row_number() OVER (ORDER BY channel_id) - 1)::INT AS feature_index, count(*) AS n,
           count(ts) AS n_timed, count(*) FILTER (isfinite(reading)) AS n_finite,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM telemetry GROUP BY channel_id)""",
    """
SELECT channel_id, channels.channel_id IS NOT NULL AS listed, feature_index, coalesce(n, 0) AS n_rows,
       coalesce(n - n_timed, 0) AS n_null_times, coalesce(n - n_finite, 0) AS n_bad_readings, first_ts, last_ts
FROM found FULL JOIN channels USING (channel_id)""",
)

CHANNEL_HEAD = build_query(
    CLEANED,
    """
SELECT channel_id, (row_number() OVER (PARTITION BY channel_id ORDER BY ts, reading))::INT AS row_no, ts, reading
FROM cleaned QUALIFY row_no <= 5""",
)

SAMPLE_INTERVALS = build_query(_GAPS, "SELECT * FROM gaps")

SAMPLING_RATE = build_query(
    _GAPS,
    "limits AS (SELECT channel_id, quantile_cont(gap_seconds, 0.99::DOUBLE) AS q99_seconds FROM gaps GROUP BY ALL)",
    """
rates AS (
    SELECT channel_id, q99_seconds, 1 / avg(gap_seconds) FILTER (gap_seconds > 0 AND gap_seconds < q99_seconds) AS hz
    FROM gaps JOIN limits USING (channel_id) GROUP BY ALL)""",
    """
SELECT channel_id, count(*) AS n_rows, q99_seconds, if(count(ts) = count(*) AND count(*) >= 3, hz, NULL) AS sampling_hz
FROM telemetry LEFT JOIN rates USING (channel_id) GROUP BY channel_id, q99_seconds, hz""",
)

DUPLICATE_TIMESTAMPS = build_query(
    CLEANED,
    """
SELECT channel_id, ts, count(*) AS n_rows, count(DISTINCT reading) AS n_values,
       min(reading) AS low_reading, max(reading) AS high_reading
FROM cleaned WHERE ts IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
)

LABEL_SPAN_COUNTS = """
SELECT channel_id, range_start, range_end, count(*) FILTER (ts BETWEEN range_start AND range_end) AS n_inside,
       count(*) FILTER (ts < range_start) AS n_before, count(*) FILTER (ts > range_end) AS n_after
FROM (SELECT *, (SELECT min(start_time) FROM anomaly_labels) AS range_start,
                (SELECT max(end_time) FROM anomaly_labels) AS range_end
      FROM telemetry)
GROUP BY ALL"""
