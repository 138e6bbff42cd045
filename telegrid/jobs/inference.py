"""Batch inference over a whole mission with the pretrained networks."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    flatten,
    floor,
    lit,
    posexplode,
    raise_error,
    size,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from telegrid.jobs.frames import build_split_frame
from telegrid.models.network import (
    CLASSIFIER,
    FORECASTER,
    STORED_CHANNELS,
    WINDOWS_PER_STEP,
    Network,
)
from telegrid.models.tasks import map_tensors
from telegrid.operators.align import Frame, build_frame, select_channels
from telegrid.operators.fill import fill_frame
from telegrid.operators.incidents import alarm_report
from telegrid.operators.metrics import error_metrics, evaluate_windows
from telegrid.operators.samples import filter_channels
from telegrid.operators.scaling import Scaling, scale_frame
from telegrid.operators.timeline import with_single_split
from telegrid.operators.windows import (
    build_forecast_pairs,
    aggregate_windows,
    majority_label,
    stacked_readings,
)
from telegrid.sources import files
from telegrid.workspace import materialize


def _build_model_inputs(
    samples: DataFrame, channels: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    return _select_and_scale_channels(build_split_frame(samples, labels), channels)


def _select_and_scale_channels(filled_frame: Frame, channels: DataFrame) -> DataFrame:
    """Select the channels the pretrained networks expect and scale them using their data sheet values."""
    scaling = Scaling.from_data_sheets(channels, STORED_CHANNELS)
    return scale_frame(select_channels(filled_frame, STORED_CHANNELS), scaling).rows


def _build_mission_windows(samples: DataFrame, channels: DataFrame) -> DataFrame:
    return aggregate_windows(
        with_single_split(_build_model_inputs(samples, channels)),
        stacked_readings("double"),
    )


def _explode_forecasts(df: DataFrame, first: Column, second: Column) -> DataFrame:
    """Zip two flattened forecasts and explode to one row per element, with its horizon step as ``step_no``."""
    pairs = arrays_zip(first.alias("first"), second.alias("second"))
    exploded = df.select(posexplode(pairs).alias("place", "pair"))
    return exploded.select(
        (floor(col("place") / FORECASTER.channels) + 1).cast("int").alias("step_no"),
        "pair.*",
    )


def _window_count() -> Column:
    return (count("*") / FORECASTER.channels).cast("bigint").alias("n_windows")


def score_mission(
    samples: DataFrame, channels: DataFrame, layers: DataFrame, folder: str
) -> DataFrame:
    """Write the pretrained classifier's score for every window of the unsplit timeline."""
    classifier = Network.load(layers, CLASSIFIER)
    scores = _build_mission_windows(samples, channels).select(
        "window_id", "first_ts", classifier.score(col("x"))
    )
    return files.write_table(scores, f"{folder}/scores")


def report_alarms(
    samples: DataFrame,
    labels: DataFrame,
    channels: DataFrame,
    layers: DataFrame,
    folder: str,
) -> DataFrame:
    """Write the ``alarms`` triggered by the ``score_mission`` scores, each matched to the labels it covers."""
    classifier = Network.load(layers, CLASSIFIER)
    frame = build_frame(samples)
    windows = aggregate_windows(
        with_single_split(_select_and_scale_channels(fill_frame(frame), channels)),
        stacked_readings("double"),
    )
    scores = windows.select("window_id", classifier.score(col("x")))
    return files.write_table(
        alarm_report(scores, with_single_split(frame.rows.drop("readings")), labels),
        f"{folder}/alarms",
    )


def ablate_subsystems(
    samples: DataFrame, channels: DataFrame, layers: DataFrame
) -> DataFrame:
    """Recompute the logit of each window ``score_mission`` flags, masking one subsystem at a time to nominal values.

    ``suspect`` marks the subsystem whose ablation lowers the logit most. Ties go to the first by name.
    """
    classifier = Network.load(layers, CLASSIFIER)
    windows = _build_mission_windows(samples, channels)
    subsystem_by_channel = dict(
        filter_channels(channels, STORED_CHANNELS)
        .select("channel_id", "subsystem")
        .dropna()
        .collect()
    )
    subsystems = sorted(set(subsystem_by_channel.values()))
    masks = [
        np.array(
            [subsystem_by_channel.get(channel) != name for channel in STORED_CHANNELS]
        )
        for name in subsystems
    ]

    def compute_logits(inputs: np.ndarray) -> np.ndarray:
        """Return each window's baseline logit, then one per subsystem, ablated only if the baseline is positive."""
        logits = np.repeat(classifier.forward(inputs), 1 + len(masks), axis=1)
        if (is_flagged := logits[:, 0] > 0).any():
            for index, mask in enumerate(masks, 1):
                logits[is_flagged, index] = classifier.forward(
                    inputs[is_flagged] * mask
                )[:, 0]
        return logits

    scored = windows.withColumn(
        "logits",
        map_tensors(compute_logits, col("x"), "array<double>", WINDOWS_PER_STEP),
    )
    baseline_logit = col("logits")[0]
    ablated_logits = F.slice("logits", 2, len(subsystems))
    return scored.select(
        "*",
        posexplode(when(baseline_logit > 0, ablated_logits)).alias(
            "place", "muted_logit"
        ),
    ).select(
        "window_id",
        lit(subsystems).cast("array<string>")[col("place")].alias("subsystem"),
        "first_ts",
        baseline_logit.alias("logit"),
        "muted_logit",
        (
            array_position(ablated_logits, array_min(ablated_logits))
            == col("place") + 1
        ).alias("suspect"),
    )


def forecast_mission(
    samples: DataFrame, channels: DataFrame, layers: DataFrame, folder: str
) -> DataFrame:
    """Write the pretrained forecaster's flattened output, in scaled units, for every window of the unsplit timeline."""
    forecast = Network.load(layers, FORECASTER).predict(col("x"))
    expected_size = FORECASTER.layers[-1].outputs
    size_error = raise_error(f"A forecast must have {expected_size} values.")
    validated_forecast = when(size(forecast) == expected_size, forecast).otherwise(
        size_error
    )
    forecasts = _build_mission_windows(samples, channels).select(
        "window_id",
        "last_ts",
        validated_forecast.cast("array<float>").alias("forecast"),
    )
    return files.write_table(forecasts, f"{folder}/forecasts")


def evaluate_classifier(
    samples: DataFrame, labels: DataFrame, channels: DataFrame, layers: DataFrame
) -> DataFrame:
    """Compute the pretrained classifier's AUROC, accuracy and focal loss on each split."""
    classifier = Network.load(layers, CLASSIFIER)
    windows = aggregate_windows(
        _build_model_inputs(samples, channels, labels),
        stacked_readings("double"),
        majority_label(),
    )
    return evaluate_windows(
        materialize(windows.select("split", "label", classifier.score(col("x"))))
    )


def evaluate_forecaster(
    samples: DataFrame, channels: DataFrame, layers: DataFrame
) -> DataFrame:
    """Compute the pretrained forecaster's error metrics at each horizon step, in scaled units."""
    forecaster = Network.load(layers, FORECASTER)
    pairs = build_forecast_pairs(
        with_single_split(_build_model_inputs(samples, channels)), element_type="double"
    )
    elements = _explode_forecasts(pairs, forecaster.predict(col("x")), flatten("y"))
    return elements.groupBy("step_no").agg(
        _window_count(), *error_metrics(col("first") - zeroifnull("second"))
    )


def compare_quantized(
    samples: DataFrame, channels: DataFrame, layers: DataFrame, folder: str
) -> DataFrame:
    """Quantise the forecaster, save it to ``folder`` and compare the saved model with the original at each step.

    A first pass calibrates each layer's activation range to its mean per-window peak, so that rare outliers
    do not stretch the range covered by the 16 quantisation levels.
    """
    forecaster = Network.load(layers, FORECASTER)
    windows = materialize(_build_mission_windows(samples, channels).select("x"))
    peaks = windows.select(forecaster.activation_peaks(col("x")).alias("peaks"))
    mean_peaks = (
        zeroifnull(avg(col("peaks")[layer]))
        for layer in range(len(FORECASTER.layers) - 1)
    )
    forecaster.quantized(list(peaks.agg(*mean_peaks).first())).save(
        samples.sparkSession, folder
    )
    return _compare_forecasts(
        windows,
        forecaster,
        Network.load_saved(samples.sparkSession, folder, FORECASTER),
    )


def compare_clipped_relu(
    samples: DataFrame, channels: DataFrame, layers: DataFrame
) -> DataFrame:
    """Compare forecasts using clipped ReLU, which quantisation requires, with forecasts using standard ReLU."""
    clipped = Network.load(layers, FORECASTER)
    unclipped = replace(clipped, architecture=replace(FORECASTER, ceiling=math.inf))
    return _compare_forecasts(
        _build_mission_windows(samples, channels), unclipped, clipped
    )


def _compare_forecasts(
    windows: DataFrame, baseline: Network, variant: Network
) -> DataFrame:
    """Compare two networks' forecasts per step. ``relative_rmse`` is the RMSE divided by the baseline forecast's RMS."""
    expected, actual = col("first"), col("second")
    return (
        _explode_forecasts(
            windows, baseline.predict(col("x")), variant.predict(col("x"))
        )
        .groupBy("step_no")
        .agg(
            _window_count(),
            *error_metrics(actual - expected),
            F.max(F.abs(actual - expected)).alias("max_abs_error"),
            sqrt(
                try_divide(F.sum((actual - expected) ** 2), F.sum(expected * expected))
            ).alias("relative_rmse"),
            try_divide(
                covar_pop(expected, actual), stddev_pop(expected) * stddev_pop(actual)
            ).alias("correlation"),
        )
    )
