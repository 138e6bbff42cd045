"""DuckDB reference SQL for the final tables of the queries in ``streams``."""

from telegrid.plans.shared_sql import CLASSIFIED, CLEANED, MEANS, USABLE, build_query

STREAM_RESAMPLE = build_query(USABLE, MEANS, "SELECT * FROM means")

STREAM_TIMELY_RESAMPLE = build_query(
    USABLE,
    """
SELECT channel_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bin_start, avg(reading) AS mean_reading, count(*) AS n_readings
FROM usable WHERE received_at BETWEEN ts AND ts + INTERVAL 1 HOUR GROUP BY ALL""",
)

STREAM_CHANNEL_STRETCHES = build_query(
    USABLE,
    """
openings AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY channel_id ORDER BY ts) + INTERVAL 5 MINUTE, true) AS opens
    FROM usable WHERE received_at BETWEEN ts AND ts + INTERVAL 1 HOUR)""",
    """
SELECT channel_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
    min(reading) AS min_reading, max(reading) AS max_reading
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY channel_id ORDER BY ts) AS stretch FROM openings)
GROUP BY channel_id, stretch""",
)

STREAM_CHANNEL_STATUS = build_query(
    USABLE,
    """
newest AS (
    SELECT channel_id, ts AS last_ts, reading AS last_reading FROM usable
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY ts DESC, received_at DESC, reading DESC) = 1)""",
    """
SELECT channel_id, count(*) AS n_samples, count(ts) FILTER (isfinite(reading)) AS n_usable, last_ts, last_reading
FROM telemetry LEFT JOIN newest USING (channel_id) GROUP BY ALL""",
)

STREAM_ALARM_EPISODES = build_query(
    USABLE,
    """
alarms AS (
    SELECT channel_id, ts, abs(reading - nominal) / greatest(spread, 1e-6) AS z
    FROM usable JOIN channels USING (channel_id) WHERE isfinite(nominal) AND isfinite(spread) AND z > 3)""",
    """
openings AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY channel_id ORDER BY ts) + INTERVAL 5 MINUTE, true) AS opens
    FROM alarms)""",
    """
SELECT channel_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_samples, max(z) AS peak_z
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY channel_id ORDER BY ts) AS episode FROM openings)
GROUP BY channel_id, episode""",
)

STREAM_LABEL_SAMPLES = build_query(
    CLEANED,
    CLASSIFIED,
    """
in_force AS (
    SELECT ts, label_seq, class_name
    FROM (SELECT DISTINCT ts FROM cleaned) JOIN classified ON ts BETWEEN start_time AND end_time
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY label_seq, type_seq) = 1)""",
    "SELECT * FROM cleaned LEFT JOIN in_force USING (ts) WHERE ts IS NOT NULL",
)
