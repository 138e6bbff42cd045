"""DuckDB SQL equivalents of the queries in ``grid``."""

from telegrid.plans.shared_sql import (
    CHANNEL_IDS,
    CLEANED,
    FEATURE_ROWS,
    MEANS,
    MISSION_FILLED,
    TIMELINE,
    USABLE,
    neighbours_sql,
    build_query,
)

RESAMPLE_MINUTE_MEAN = build_query(USABLE, MEANS, "SELECT * FROM means")

RESAMPLE_DAY_ORIGIN = """
SELECT channel_id, time_bucket(INTERVAL 7 MINUTE, ts, origin) AS bin_start,
       avg(reading) AS mean_reading, count(*) AS n_readings
FROM (SELECT *, (min(ts) OVER (PARTITION BY channel_id))::DATE::TIMESTAMP AS origin
      FROM telemetry WHERE ts BETWEEN '2011-01-04 01:00:00' AND '2024-12-20 18:00:00')
WHERE isfinite(reading) GROUP BY ALL"""

RESAMPLE_ZOOM_LEVELS = build_query(
    USABLE,
    """
labelled AS (
    SELECT '500ms' AS resample_rule, time_bucket(INTERVAL 500 MILLISECOND, ts) AS bin_label, * FROM usable
    UNION ALL SELECT 'W', (ts::DATE + (7 - isodow(ts))::INT)::TIMESTAMP, * FROM usable
    UNION ALL SELECT 'MS', make_timestamp(year(ts), month(ts), 1, 0, 0, 0), * FROM usable)""",
    """
SELECT resample_rule, channel_id, bin_label, avg(reading) AS mean_reading, count(*) AS n_readings
FROM labelled GROUP BY ALL""",
)

TIMELINE_SPLITS = build_query(USABLE, TIMELINE, "SELECT * FROM timeline")

ALIGN_CHANNELS = build_query(
    MISSION_FILLED,
    """
SELECT minute_start, list(mean_reading ORDER BY channel_id) AS readings, count(mean_reading)::INT AS n_present
FROM cells GROUP BY ALL""",
)

ALIGN_RAW_SAMPLES = build_query(
    CLEANED,
    """
SELECT ts, channel_12, channel_13, channel_15
FROM (SELECT DISTINCT ts FROM cleaned WHERE channel_id IN (12, 13, 15) AND ts IS NOT NULL)
LEFT JOIN (SELECT ts, reading AS channel_12 FROM cleaned WHERE channel_id = 12) USING (ts)
LEFT JOIN (SELECT ts, reading AS channel_13 FROM cleaned WHERE channel_id = 13) USING (ts)
LEFT JOIN (SELECT ts, reading AS channel_15 FROM cleaned WHERE channel_id = 15) USING (ts)""",
)

GAP_FILL_LINEAR = build_query(
    MISSION_FILLED,
    "SELECT channel_id, minute_start, value AS filled_reading, mean_reading IS NOT NULL AS observed FROM filled",
)

GAP_FILL_HOLD = build_query(
    MISSION_FILLED,
    """
SELECT channel_id, minute_start,
       coalesce(earlier.value, later.value) AS filled_reading, coalesce(earlier.ts, later.ts) AS source_minute
FROM neighbours""",
)

GAP_FILL_SPLIT_TIME = build_query(
    USABLE,
    CHANNEL_IDS,
    MEANS,
    TIMELINE,
    neighbours_sql("channel_id, split"),
    """
SELECT channel_id, minute_start, split, coalesce(
    mean_reading,
    earlier.value + (later.value - earlier.value) * epoch(minute_start - earlier.ts) / epoch(later.ts - earlier.ts),
    earlier.value,
    later.value) AS filled_reading
FROM neighbours""",
)

FILL_GAP_AUDIT = build_query(
    MISSION_FILLED,
    """
runs AS (
    SELECT split, channel_id, count(*) AS n_rows, count(*) - count(mean_reading) AS gap
    FROM (SELECT *, count(mean_reading) OVER (PARTITION BY split, channel_id ORDER BY row_pos) AS run FROM cells)
    GROUP BY split, channel_id, run)""",
    """
SELECT split, channel_id, sum(n_rows)::BIGINT AS n_rows, sum(gap)::BIGINT AS n_missing,
       count(*) FILTER (gap > 0) AS n_gaps, max(gap) AS longest_gap
FROM runs GROUP BY ALL""",
)

FEATURE_MATRIX_EXPORT = build_query(
    MISSION_FILLED,
    FEATURE_ROWS,
    "SELECT minute_start, row_pos, features FROM timeline JOIN feature_rows USING (row_pos)",
)
