"""DuckDB SQL equivalents of the queries in ``charts``."""

from telegrid.plans.shared_sql import CLEANED, MEANS, USABLE, build_query

_REQUESTED = """
entries AS (
    SELECT * FROM (SELECT *, trim(unnest(string_split(channel_list, ',')), ' ') AS entry FROM extract_requests)
    WHERE entry <> ''),
requested AS (
    SELECT DISTINCT * EXCLUDE (entry), try_cast(entry AS BIGINT) AS channel_id FROM entries
    WHERE request_id NOT IN (SELECT request_id FROM entries WHERE NOT regexp_full_match(entry, '[0-9]{1,18}')))"""

PLOT_EXTRACT = build_query(
    """
usable AS (
    SELECT * FROM telemetry
    WHERE channel_id IN (12, 13, 16) AND isfinite(reading)
      AND ts BETWEEN '2011-01-04 01:00:00' AND '2024-12-20 18:00:00')""",
    MEANS,
    "kept AS (SELECT * FROM means QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY minute_start) % 3 = 1)",
    """
SELECT minute_start,
       max(mean_reading) FILTER (channel_id = 12) AS channel_12,
       max(mean_reading) FILTER (channel_id = 13) AS channel_13,
       max(mean_reading) FILTER (channel_id = 16) AS channel_16,
       count(*) FILTER (channel_name = 'channel_12') > 0 AS shaded_12,
       count(*) FILTER (channel_name = 'channel_13') > 0 AS shaded_13,
       count(*) FILTER (channel_name = 'channel_16') > 0 AS shaded_16
FROM kept LEFT JOIN anomaly_labels ON minute_start BETWEEN start_time AND end_time GROUP BY ALL""",
)

DECIMATE_CHANNELS = build_query(
    CLEANED,
    """
SELECT channel_id, row_number() OVER (PARTITION BY channel_id ORDER BY ts, reading) - 1 AS sample_no, ts, reading
FROM cleaned WHERE ts IS NOT NULL QUALIFY sample_no % 10 = 0""",
)

CHANNEL_ENVELOPES = build_query(
    USABLE,
    "placed AS (SELECT *, epoch_us(ts) - epoch_us(min(ts) OVER ()) AS elapsed FROM usable)",
    """
SELECT channel_id, column_no, min(ts) AS first_ts, max(ts) AS last_ts,
       min(reading) AS low_reading, max(reading) AS high_reading, count(*) AS n_readings
FROM (SELECT *, elapsed // (max(elapsed) OVER () // 1920 + 1) AS column_no FROM placed) GROUP BY ALL""",
)

REQUESTED_EXTRACTS = build_query(
    CLEANED,
    _REQUESTED,
    """
taken AS (
    SELECT *, (min(ts) OVER (PARTITION BY request_id, channel_id))::DATE::TIMESTAMP AS origin,
           try_cast(regexp_extract(resample_rule, '[0-9]+') AS BIGINT)
           * CASE regexp_extract(resample_rule, '[a-z]+') WHEN 's' THEN 1 WHEN 'min' THEN 60 ELSE 3600 END AS width
    FROM requested JOIN cleaned USING (channel_id)
    WHERE ts BETWEEN range_start AND range_end
      AND regexp_full_match(coalesce(resample_rule, ''), '(0*[1-9][0-9]*(s|min|h))?'))""",
    """
points AS (
    SELECT request_id, channel_id, every_nth, ts, reading FROM taken WHERE width IS NULL
    UNION ALL
    SELECT request_id, channel_id, every_nth, time_bucket(to_seconds(width), ts, origin), avg(reading)
    FROM taken WHERE width IS NOT NULL AND reading IS NOT NULL GROUP BY ALL)""",
    """
SELECT request_id, channel_id,
       row_number() OVER (PARTITION BY request_id, channel_id ORDER BY ts, reading) - 1 AS point_no, ts, reading
FROM points QUALIFY point_no % greatest(every_nth, 1) = 0""",
)

REQUESTED_LABEL_OVERLAPS = build_query(
    _REQUESTED,
    "placed AS (SELECT *, trim(replace(channel_name, 'channel_', ''), ' ') AS digits FROM anomaly_labels)",
    """
SELECT request_id, label_seq, channel_id, start_time, end_time, channel_name = 'channel_' || channel_id AS shaded
FROM requested JOIN placed ON channel_id = try_cast(digits AS BIGINT)
WHERE regexp_full_match(digits, '[0-9]{1,18}') AND end_time >= range_start AND start_time <= range_end""",
)
