"""DuckDB SQL equivalents of the queries in ``anomalies``."""

from telegrid.plans.shared_sql import (
    CLASSIFIED,
    CLEANED,
    MARKED,
    TIMELINE,
    USABLE,
    RESOLVED_CLASSES,
    build_query,
)

_FLAGGED = f"""{CLEANED},
flagged AS (
    SELECT *, EXISTS (
        FROM anomaly_labels WHERE channel_name = 'channel_' || channel_id AND ts BETWEEN start_time AND end_time
    ) AS in_anomaly
    FROM cleaned WHERE ts IS NOT NULL)"""

LABELS_WITH_CLASS = build_query(CLASSIFIED, "SELECT * FROM classified")

CLASS_VOCABULARY = build_query(
    CLASSIFIED,
    """
SELECT *, (row_number() OVER (PARTITION BY label_mode ORDER BY name) - 1)::INT AS name_idx
FROM (SELECT 'class' AS label_mode, class_name AS name FROM classified
      UNION SELECT 'subclass', subclass_name FROM classified)""",
)

TIMELINE_BINARY_LABELS = build_query(
    USABLE, TIMELINE, MARKED, "SELECT minute_start, is_anomaly FROM marked"
)

TIMELINE_CLASS_LABELS = build_query(
    USABLE,
    TIMELINE,
    RESOLVED_CLASSES,
    """
SELECT minute_start, label_seq, coalesce(class_idx, -1) AS class_idx, coalesce(subclass_idx, -1) AS subclass_idx
FROM timeline LEFT JOIN winners USING (row_pos)""",
)

LABEL_COVERAGE_AUDIT = build_query(
    USABLE,
    TIMELINE,
    """
counted AS (
    SELECT *,
           (SELECT count(*) FROM timeline WHERE minute_start BETWEEN start_time AND end_time) AS n_minutes,
           (SELECT count(*) FROM telemetry
            WHERE channel_name = 'channel_' || channel_id AND ts BETWEEN start_time AND end_time) AS n_own_samples
    FROM anomaly_labels)""",
    """
SELECT label_seq,
       CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'no_bounds' WHEN end_time < start_time THEN 'reversed'
            WHEN n_minutes = 0 THEN 'invisible' ELSE 'visible' END AS status,
       n_minutes, n_own_samples
FROM counted""",
)

ANOMALY_EPISODES = build_query(
    "proper AS (SELECT * FROM anomaly_labels WHERE start_time <= end_time)",
    """
openings AS (
    SELECT DISTINCT start_time AS episode_start FROM proper own
    WHERE NOT EXISTS (FROM proper WHERE start_time < own.start_time AND end_time >= own.start_time))""",
    """
SELECT episode_start, max(end_time) AS episode_end, count(*) AS n_labels, count(DISTINCT anomaly_id) AS n_anomalies
FROM proper ASOF JOIN openings ON start_time >= episode_start GROUP BY ALL""",
)

LINKED_ANOMALY_GROUPS = build_query(
    "proper AS (SELECT * FROM anomaly_labels WHERE start_time <= end_time AND anomaly_id IS NOT NULL)",
    """
links AS (
    SELECT DISTINCT a.anomaly_id AS one, b.anomaly_id AS other FROM proper a JOIN proper b
    ON a.channel_name = b.channel_name AND a.start_time <= b.end_time AND b.start_time <= a.end_time)""",
    """
reach(anomaly_id, reached) AS (
    SELECT anomaly_id, anomaly_id FROM anomaly_labels WHERE anomaly_id IS NOT NULL
    UNION SELECT anomaly_id, other FROM reach JOIN links ON reached = one)""",
    "SELECT anomaly_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY ALL",
)

SAMPLE_ANOMALY_FLAGS = build_query(_FLAGGED, "SELECT * FROM flagged")

CHANNEL_ANOMALY_CONTRAST = build_query(
    _FLAGGED,
    """
SELECT channel_id, in_anomaly, count(*) AS n_readings, avg(reading) AS mean_reading,
       greatest(stddev_pop(reading), 1e-4) AS std_reading, min(reading) AS low_reading, max(reading) AS high_reading
FROM flagged WHERE reading IS NOT NULL GROUP BY ALL""",
)
