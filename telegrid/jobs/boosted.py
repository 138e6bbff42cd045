"""Train and save boosted trees on window summary features."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from telegrid.jobs.classification import ClassBalance, prepare_train_split
from telegrid.jobs.dataset import DatasetSpec
from telegrid.jobs.frames import build_normalized_dataset
from telegrid.models.boosting import Boosting, best_round
from telegrid.models.detectors import BoostedDetector, Detector
from telegrid.models.features import window_summary
from telegrid.operators.metrics import evaluate_windows
from telegrid.operators.windows import WINDOW_KEYS, WindowShape
from telegrid.sources import files
from telegrid.workspace import materialize, create_local_df

_SCORES_SCHEMA = (
    "split string, window_id bigint, label int, round_scores array<double>, best_round int, score double,"
    " prediction int"
)


def train_boosted(
    samples: DataFrame,
    labels: DataFrame,
    output_dir: str,
    params: Boosting = Boosting(),
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Train class-weighted boosted trees and return scores for all windows, or no rows if the train split is empty.

    Writes the best round's ``BoostedDetector``, the ``scores`` table and ``report.json`` (validation AUROC per round
    and metrics per split) to ``output_dir``. The ``score`` column is computed by reloading the saved model.
    """
    spark = samples.sparkSession
    files.require_unused(spark, f"{output_dir}/norm_stats")
    windows, scaling = build_normalized_dataset(samples, labels, shape)
    summaries = materialize(
        windows.select(*WINDOW_KEYS, "label", window_summary(col("x")).alias("inputs"))
    )
    examples = summaries.withColumn("features", array_to_vector("inputs"))
    balance = ClassBalance(examples)
    if not balance.sizes["train"]:
        return create_local_df(spark, [], _SCORES_SCHEMA)

    train_df = prepare_train_split(
        examples.drop("inputs").withColumn(
            "weight", lit(balance.weights.tolist())[col("label")]
        )
    )
    full_model, history = params.fit(train_df, examples.filter(col("split") == "val"))
    best_round_no = best_round(history)
    settings = DatasetSpec(shape=shape).window_settings(scaling.channel_ids)
    BoostedDetector(
        PipelineModel(full_model.stages[:best_round_no]), params, scaling, settings
    ).save(spark, output_dir)

    round_scores_df = params.with_round_scores(examples, full_model).withColumnRenamed(
        "round_scores", "of_all_rounds"
    )
    scored_df = Detector.load(spark, output_dir).judge(
        round_scores_df.withColumn("best_round", lit(best_round_no))
    )
    scores = files.write_table(
        scored_df.withColumnRenamed("of_all_rounds", "round_scores"),
        f"{output_dir}/scores",
    )
    report = {
        "label_counts": balance.counts,
        "class_weights": balance.weights.tolist(),
        "val_auroc": history,
        "best_round": best_round_no,
        "metrics": {
            row.split: row.asDict() for row in evaluate_windows(scores).collect()
        },
    }
    files.write_json(spark, f"{output_dir}/report.json", report)
    return scores
