"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The SQL favours obvious correctness over speed: whole-table windows, plain range joins and no
slicing. It shares no logic with the Spark code, so comparing their results is an independent check.
"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + select


USABLE = (
    "usable AS (SELECT * FROM telemetry WHERE ts IS NOT NULL AND isfinite(reading))"
)

CLEANED = "cleaned AS (SELECT channel_id, ts, if(isfinite(reading), reading, NULL) AS reading FROM telemetry)"

CHANNEL_IDS = "channel_ids AS (SELECT DISTINCT channel_id FROM telemetry)"

MEANS = """
means AS (
    SELECT channel_id, date_trunc('minute', ts) AS minute_start, avg(reading) AS mean_reading, count(*) AS n_readings
    FROM usable GROUP BY ALL)"""

TIMELINE = """
numbered AS (
    SELECT minute_start, row_number() OVER (ORDER BY minute_start) - 1 AS row_pos, count(*) OVER () AS n
    FROM (SELECT DISTINCT date_trunc('minute', ts) AS minute_start FROM usable)),
assigned AS (
    SELECT minute_start, row_pos,
           CASE WHEN row_pos < floor(n * 0.7::DOUBLE) THEN 'train'
                WHEN row_pos < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split
    FROM numbered),
timeline AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY row_pos) - 1 AS split_pos FROM assigned)"""

MARKED = """
marked AS (
    SELECT *, EXISTS (FROM anomaly_labels WHERE minute_start BETWEEN start_time AND end_time)::INT AS is_anomaly
    FROM timeline)"""


def neighbours_sql(partition_by: str) -> str:
    """Return CTEs that add the nearest ``earlier`` and ``later`` observations in its series to each grid cell."""
    return f"""
cells AS (
    SELECT *, if(mean_reading IS NULL, NULL, {{'pos': row_pos, 'ts': minute_start, 'value': mean_reading}}) AS seen
    FROM (SELECT *, unnest((SELECT list(channel_id) FROM channel_ids)) AS channel_id FROM timeline)
    LEFT JOIN means USING (channel_id, minute_start)),
neighbours AS (
    SELECT *,
           last_value(seen IGNORE NULLS) OVER (PARTITION BY {partition_by} ORDER BY row_pos) AS earlier,
           last_value(seen IGNORE NULLS) OVER (PARTITION BY {partition_by} ORDER BY row_pos DESC) AS later
    FROM cells)"""


FILLED = f"""{MEANS}, {TIMELINE}, {neighbours_sql("channel_id")},
filled AS (
    SELECT * EXCLUDE (seen, earlier, later), coalesce(
        mean_reading,
        earlier.value + (later.value - earlier.value) * (row_pos - earlier.pos) / (later.pos - earlier.pos),
        earlier.value,
        later.value) AS value
    FROM neighbours)"""

MISSION_FILLED = f"{USABLE}, {CHANNEL_IDS}, {FILLED}"

FEATURE_ROWS = """
feature_rows AS (SELECT row_pos, list(value::FLOAT ORDER BY channel_id) AS features FROM filled GROUP BY ALL)"""


def window_rows_sql(window_size: int = 60) -> str:
    """Return CTEs that select the timeline rows of every complete window of ``window_size`` rows."""
    return f"""
starts AS (
    SELECT split, split_pos // 30 AS window_id, row_pos AS first_pos FROM timeline
    QUALIFY split_pos % 30 = 0 AND split_pos + {window_size} <= count(*) OVER (PARTITION BY split)),
members AS (
    SELECT starts.split, window_id, row_pos, minute_start, row_pos - first_pos AS place
    FROM starts JOIN timeline ON row_pos >= first_pos AND row_pos < first_pos + {window_size})"""


WINDOW_LABELS = f"""{MARKED},
window_labels AS (
    SELECT split, window_id, min(minute_start) AS first_minute, max(minute_start) AS last_minute,
           sum(is_anomaly)::INT AS n_anomalous, (n_anomalous >= 30)::INT AS label
    FROM members JOIN marked USING (split, row_pos, minute_start) GROUP BY split, window_id)"""

ALL_SPLITS = "all_splits AS (SELECT unnest(['train', 'val', 'test']) AS split)"

CLASSIFIED = """
classified AS (
    SELECT label_seq, type_seq, l.anomaly_id, channel_name, start_time, end_time,
           coalesce(class_name, 'Unknown') AS class_name, coalesce(subclass_name, 'Unknown') AS subclass_name
    FROM anomaly_labels l LEFT JOIN anomaly_types t ON l.anomaly_id IS NOT DISTINCT FROM t.anomaly_id)"""

RESOLVED_CLASSES = f"""{CLASSIFIED},
indexed AS (
    SELECT *, (dense_rank() OVER (ORDER BY class_name) - 1)::INT AS class_idx,
              (dense_rank() OVER (ORDER BY subclass_name) - 1)::INT AS subclass_idx
    FROM classified),
winners AS (
    SELECT row_pos, label_seq, class_name, class_idx, subclass_idx
    FROM timeline JOIN indexed ON minute_start BETWEEN start_time AND end_time
    QUALIFY row_number() OVER (PARTITION BY row_pos ORDER BY label_seq, type_seq) = 1)"""
