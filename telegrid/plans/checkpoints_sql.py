"""DuckDB SQL equivalents of the queries in ``checkpoints``."""

from telegrid.plans.shared_sql import CLASSIFIED, build_query

_SCORES = "scores AS (SELECT * FROM detector_scores WHERE isfinite(score) AND score BETWEEN 0 AND 1)"

_JUDGED = f"""{_SCORES},
instants AS (
    SELECT window_start, window_start + to_minutes(unnest(range(60))) AS ts
    FROM (SELECT DISTINCT window_start FROM scores)),
truth AS (
    SELECT window_start,
           sum(EXISTS (FROM anomaly_labels WHERE ts BETWEEN start_time AND end_time)::INT) >= 30 AS positive
    FROM instants GROUP BY ALL),
judged AS (SELECT * FROM scores JOIN truth USING (window_start))"""

_AUROCS = f"""{_JUDGED},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, epoch_no ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, epoch_no, score) - 1) / 2 AS mean_rank
    FROM judged),
aurocs AS (
    SELECT run_id, epoch_no, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
           (sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auroc
    FROM ranked GROUP BY run_id, epoch_no)"""

CHECKPOINT_AUROC = build_query(_AUROCS, "SELECT * FROM aurocs")

CHECKPOINT_LOSS_ACCURACY = build_query(
    _JUDGED,
    """
losses AS (
    SELECT *, least(greatest(if(positive, score, 1 - score), 1e-7), 1 - 1e-7) AS q,
           -0.25 * (1 - q) ** 2 * ln(q) AS loss,
           greatest(count(*) FILTER (positive) OVER (PARTITION BY run_id, epoch_no), 1) AS a,
           greatest(count(*) FILTER (NOT positive) OVER (PARTITION BY run_id, epoch_no), 1) AS b
    FROM judged)""",
    """
SELECT run_id, epoch_no, count(*) AS n_rows, avg(((score > 0.5) = positive)::INT) AS accuracy, avg(loss) AS focal_loss,
       avg(loss * (a + b) / (2 * if(positive, a, b))) AS weighted_focal_loss
FROM losses GROUP BY ALL""",
)

CHECKPOINT_ROC_CURVE = build_query(
    _JUDGED,
    """
tried AS (
    SELECT *, CASE threshold_no WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE threshold_no / 199 END AS threshold
    FROM (SELECT *, unnest(range(200))::INT AS threshold_no FROM judged))""",
    """
SELECT run_id, epoch_no, threshold_no, threshold,
       count(*) FILTER (score > threshold AND positive) AS true_pos,
       count(*) FILTER (score > threshold AND NOT positive) AS false_pos,
       count(*) FILTER (score <= threshold AND positive) AS false_neg,
       count(*) FILTER (score <= threshold AND NOT positive) AS true_neg
FROM tried GROUP BY ALL""",
)

EARLY_STOPPING_CHOICE = build_query(
    _AUROCS,
    """
progress AS (
    SELECT *, auroc IS NOT NULL AND NOT EXISTS (
        FROM aurocs past WHERE past.run_id = own.run_id AND past.epoch_no < own.epoch_no AND past.auroc >= own.auroc
    ) AS improves
    FROM aurocs own)""",
    """
stalls AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY epoch_no ROWS 4 PRECEDING) AS stalled
    FROM progress)""",
    """
stops AS (
    SELECT run_id, coalesce(min(epoch_no) FILTER (stalled = 5), max(epoch_no)) AS stop_epoch
    FROM stalls GROUP BY ALL)""",
    """
SELECT run_id, stop_epoch, max(epoch_no) FILTER (improves) AS best_epoch,
       arg_max(auroc, epoch_no) FILTER (improves) AS best_auroc
FROM progress JOIN stops USING (run_id) WHERE epoch_no <= stop_epoch GROUP BY ALL""",
)

ANOMALY_DETECTION_RECALL = build_query(
    _SCORES,
    CLASSIFIED,
    """
proper AS (
    SELECT * FROM classified WHERE anomaly_id IS NOT NULL AND start_time <= end_time
    QUALIFY row_number() OVER (PARTITION BY label_seq ORDER BY type_seq) = 1)""",
    """
SELECT run_id, epoch_no, class_name, count(DISTINCT anomaly_id) AS n_seen,
       count(DISTINCT anomaly_id) FILTER (score > 0.5) AS n_caught, n_caught / n_seen AS recall
FROM scores JOIN proper ON end_time >= window_start AND start_time < window_start + INTERVAL 60 MINUTE
GROUP BY run_id, epoch_no, class_name""",
)
