"""DuckDB reference SQL for the queries in ``upserts`` that do not read delivered files."""

from telegrid.plans.shared_sql import CLEANED, USABLE, build_query

LATE_SAMPLE_UPSERT = build_query(
    USABLE,
    """
SELECT channel_id, date_trunc('minute', ts) AS minute_start, count(*) AS n_readings, avg(reading) AS mean_reading,
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, received_at > ts + INTERVAL 1 HOUR AS late FROM usable) GROUP BY ALL""",
)

COMPACT_SAMPLE_STORE = build_query(
    CLEANED,
    """
SELECT channel_id, date_trunc('day', ts)::TIMESTAMP AS day_start, count(*) AS n_samples,
       (sum(count(*)) OVER (PARTITION BY channel_id ORDER BY day_start) - count(*))::BIGINT AS first_sample_no,
       min(ts) AS first_ts, max(ts) AS last_ts, min(reading) AS min_reading, max(reading) AS max_reading
FROM cleaned WHERE ts IS NOT NULL GROUP BY channel_id, day_start""",
)
