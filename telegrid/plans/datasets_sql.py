"""DuckDB SQL equivalents of the queries in ``datasets``."""

from telegrid.plans.shared_sql import (
    ALL_SPLITS,
    CHANNEL_IDS,
    FEATURE_ROWS,
    FILLED,
    MISSION_FILLED,
    TIMELINE,
    USABLE,
    WINDOW_LABELS,
    RESOLVED_CLASSES,
    window_rows_sql,
    build_query,
)

_TENSORS = f"""{FEATURE_ROWS}, {window_rows_sql()},
tensors AS (
    SELECT split, window_id, list(features ORDER BY place) AS x
    FROM members JOIN feature_rows USING (row_pos) GROUP BY ALL)"""

_STATS = f"""{window_rows_sql()},
stats AS (
    SELECT channel_id, avg(value) AS mean, sqrt(greatest(var_pop(value), 1e-8)) AS std
    FROM members JOIN filled USING (split, row_pos) WHERE split = 'train' AND value IS NOT NULL GROUP BY ALL)"""


def _class_dataset_sql(channel_ids: str, start: str, index: str) -> str:
    return build_query(
        channel_ids,
        f"""
usable AS (
    SELECT * FROM telemetry SEMI JOIN channel_ids USING (channel_id)
    WHERE isfinite(reading) AND ts BETWEEN {start} AND (SELECT max(end_time) FROM anomaly_labels))""",
        FILLED,
        _TENSORS,
        RESOLVED_CLASSES,
        f"""
commonest AS (
    SELECT split, window_id, {index} AS label FROM members JOIN winners USING (row_pos) GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY split, window_id ORDER BY count(*) DESC, {index}) = 1)""",
        """
SELECT split, window_id, x, coalesce(label, -1) AS label FROM tensors LEFT JOIN commonest USING (split, window_id)""",
    )


BUILD_WINDOW_DATASET = build_query(
    MISSION_FILLED,
    _TENSORS,
    WINDOW_LABELS,
    """
SELECT split, window_id, first_minute, last_minute, x, label
FROM tensors JOIN window_labels USING (split, window_id)""",
)

BUILD_CLASS_DATASET = _class_dataset_sql(
    CHANNEL_IDS, "(SELECT min(start_time) FROM anomaly_labels)", "class_idx"
)

BUILD_SELECTED_DATASET = _class_dataset_sql(
    """
channel_ids AS (
    SELECT DISTINCT channel_id FROM telemetry WHERE channel_id BETWEEN 12 AND 46 OR channel_id IN (76, 99))""",
    "TIMESTAMP '2011-01-04 01:00:00'",
    "subclass_idx",
)

DATASET_CACHE_MANIFEST = build_query(
    USABLE,
    CHANNEL_IDS,
    TIMELINE,
    window_rows_sql(),
    ALL_SPLITS,
    """
SELECT split, count(window_id) AS n_windows, (n_windows + 127) // 128 AS n_batches, 60 AS window_rows, 30 AS stride,
       '1min' AS resample_rule, (SELECT count(*)::INT FROM channel_ids) AS n_channels,
       (SELECT list('channel_' || channel_id ORDER BY channel_id) FROM channel_ids) AS feature_names
FROM all_splits LEFT JOIN starts USING (split) GROUP BY split""",
)

WINDOW_BINARY_LABELS = build_query(
    USABLE, TIMELINE, window_rows_sql(), WINDOW_LABELS, "SELECT * FROM window_labels"
)

CLASS_WEIGHTS = build_query(
    USABLE,
    TIMELINE,
    window_rows_sql(),
    WINDOW_LABELS,
    ALL_SPLITS,
    """
counts AS (
    SELECT split, count(*) FILTER (label = 0) AS n_normal, count(*) FILTER (label = 1) AS n_anomalous,
           greatest(n_normal, 1) AS a, greatest(n_anomalous, 1) AS b
    FROM all_splits LEFT JOIN (SELECT split, label FROM window_labels) USING (split) GROUP BY split)""",
    """
SELECT split, n_normal, n_anomalous, (a + b) / (2 * a) AS weight_normal, (a + b) / (2 * b) AS weight_anomalous
FROM counts""",
)

CLASS_SPLIT_DISTRIBUTION = build_query(
    USABLE,
    TIMELINE,
    window_rows_sql(),
    RESOLVED_CLASSES,
    """
commonest AS (
    SELECT split, window_id, class_name FROM members JOIN winners USING (row_pos) GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY split, window_id ORDER BY count(*) DESC, class_name) = 1)""",
    """
SELECT class_name, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val,
       count(*) FILTER (split = 'test') AS n_test
FROM commonest GROUP BY ALL""",
)

WINDOW_SETTING_SWEEP = build_query(
    USABLE,
    "widths AS (SELECT unnest([10, 60, 300]) AS bin_seconds)",
    "shapes AS (SELECT *, unnest([60, 60, 45, 30]) AS window_rows, unnest([30, 60, 20, 45]) AS stride FROM widths)",
    "settings AS (SELECT *, unnest(['train', 'val', 'test']) AS split FROM shapes)",
    """
bins AS (
    SELECT DISTINCT bin_seconds, time_bucket(to_seconds(bin_seconds), ts) AS bin_start
    FROM (SELECT ts, unnest([10, 60, 300]) AS bin_seconds FROM usable))""",
    """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bin_seconds ORDER BY bin_start) - 1 AS pos,
           count(*) OVER (PARTITION BY bin_seconds) AS n,
           EXISTS (FROM anomaly_labels WHERE bin_start BETWEEN start_time AND end_time)::INT AS flag
    FROM bins)""",
    """
series AS (
    SELECT bin_seconds, list(flag ORDER BY pos) AS flags,
           CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                WHEN pos < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split
    FROM numbered GROUP BY ALL)""",
    """
judged AS (
    SELECT *, [2 * list_sum(flags[s + 1 : s + window_rows]) >= window_rows
               FOR s IN range(0, len(flags) - window_rows + 1, stride)] AS labels
    FROM settings LEFT JOIN series USING (bin_seconds, split))""",
    """
SELECT bin_seconds, window_rows, stride, split, coalesce(len(labels), 0) AS n_windows,
       coalesce(list_sum(labels::INT[]), 0)::BIGINT AS n_anomalous
FROM judged""",
)

CHANNEL_FIRST_WINDOWS = build_query(
    MISSION_FILLED,
    window_rows_sql(),
    WINDOW_LABELS,
    """
series AS (
    SELECT split, window_id, channel_id, list(value::FLOAT ORDER BY place) AS in_time
    FROM members JOIN filled USING (split, row_pos) GROUP BY ALL)""",
    """
SELECT split, window_id, list(in_time ORDER BY channel_id) AS x, label
FROM series JOIN window_labels USING (split, window_id) GROUP BY ALL""",
)

FORECAST_PAIRS = build_query(
    MISSION_FILLED,
    FEATURE_ROWS,
    window_rows_sql(90),
    """
SELECT split, window_id, max(minute_start) FILTER (place = 60) AS target_minute,
       list(features ORDER BY place) FILTER (place < 60) AS x, list(features ORDER BY place) FILTER (place >= 60) AS y
FROM members JOIN feature_rows USING (row_pos) GROUP BY ALL""",
)

NORM_STATS = build_query(
    MISSION_FILLED,
    _STATS,
    "SELECT * FROM channel_ids LEFT JOIN stats USING (channel_id)",
)

NORMALIZED_WINDOWS = build_query(
    MISSION_FILLED,
    _STATS,
    WINDOW_LABELS,
    """
SELECT split, window_id, list(((value - mean) / std)::FLOAT ORDER BY place, channel_id) AS features, label
FROM members JOIN filled USING (split, row_pos) LEFT JOIN stats USING (channel_id)
JOIN window_labels USING (split, window_id) GROUP BY ALL""",
)

SPLIT_DRIFT_REPORT = build_query(
    MISSION_FILLED,
    _STATS,
    """
SELECT split, channel_id, avg((value - mean) / std) AS z_mean, stddev_pop((value - mean) / std) AS z_std
FROM filled LEFT JOIN stats USING (channel_id) GROUP BY ALL""",
)

REFRESH_WINDOW_CACHE = f"""
WITH refreshed AS ({BUILD_WINDOW_DATASET}),
early AS (SELECT * FROM telemetry WHERE received_at < '2024-01-01' AND received_at <= ts + INTERVAL 60 DAY),
old AS (WITH telemetry AS (FROM early) FROM ({BUILD_WINDOW_DATASET}))
SELECT refreshed.*, CASE
    WHEN old.window_id IS NULL THEN 'added'
    WHEN (old.first_minute, old.last_minute, old.label, len(old.x[1]))
         = (refreshed.first_minute, refreshed.last_minute, refreshed.label, len(refreshed.x[1]))
     AND list_bool_and([
             coalesce(abs(pair[1] - pair[2]) <= 1e-5 * abs(pair[2]), pair[1] IS NOT DISTINCT FROM pair[2])
             FOR pair IN list_zip(flatten(refreshed.x), flatten(old.x))]) THEN 'kept'
    ELSE 'changed' END AS outcome
FROM refreshed LEFT JOIN old ON (old.split, old.window_id) = (refreshed.split, refreshed.window_id)"""
