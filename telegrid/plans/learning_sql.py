"""DuckDB reference SQL for the only query in ``learning`` that does not use a fitted model."""

from telegrid.plans.shared_sql import MISSION_FILLED, window_rows_sql, build_query

PERSISTENCE_FORECAST_ERRORS = build_query(
    MISSION_FILLED,
    window_rows_sql(90),
    """
errors AS (
    SELECT split, window_id, channel_id,
           value - max(value) FILTER (place = 59) OVER (PARTITION BY split, window_id, channel_id) AS miss
    FROM members JOIN filled USING (split, row_pos) WHERE value IS NOT NULL QUALIFY place >= 60)""",
    """
SELECT split, channel_id, count(DISTINCT window_id) AS n_pairs, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
       sqrt(mse) AS rmse
FROM errors GROUP BY split, channel_id""",
)
