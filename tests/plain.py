"""Slow, single-node reference implementations of logic SQL cannot express, written independently of the library."""

import io
import math
import re
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

_CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*+)"|(?!")((?:[^,\r\n]|\r(?!\n))*))(,|\r?\n|\Z)'
)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_csv(text: str) -> tuple[list[str], list[list[str | None]]] | None:
    """Parse CSV text into ``(header, records)``, or return None if it is empty or malformed."""
    text, pos, rows, row = text.removeprefix("\ufeff") + "\r\n", 0, [], []
    while pos < len(text):
        field_match = _CSV_FIELD_PATTERN.match(text, pos)
        if not field_match:
            return None
        quoted, unquoted, delimiter = field_match.groups()
        pos = field_match.end()
        if row or unquoted != "" or delimiter == ",":
            row.append(
                (unquoted if quoted is None else quoted.replace('""', '"')) or None
            )
        if row and delimiter != ",":
            rows, row = [*rows, row], []
    if not rows or any(len(record) > len(rows[0]) for record in rows):
        return None
    return rows[0], [
        record + [None] * (len(rows[0]) - len(record)) for record in rows[1:]
    ]


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
        text or "",
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def parse_finite_float(text: str | None) -> float | None:
    try:
        return (
            float(text)
            if math.isfinite(float(text)) and not set(text) - set("0123456789+-.eE")
            else None
        )
    except (TypeError, ValueError):
        return None


def side_tables(
    data_dir: str, file_name: str
) -> dict[int, tuple[list[str], list[dict]] | None]:
    """Map each delivery ID to the file's header and records (keyed by column name), or to None if unreadable."""
    matching_files = (
        file for file in table(data_dir, "side_files") if file["file_name"] == file_name
    )
    parsed = {
        file["delivery_id"]: read_csv(file["file_text"]) for file in matching_files
    }
    return {
        delivery_id: csv
        and (csv[0], [dict(zip(csv[0], r, strict=True)) for r in csv[1]])
        for delivery_id, csv in parsed.items()
    }


def archives(data_dir: str) -> list[dict]:
    """Parse every channel archive and return it with its status, header, timestamps and readings."""
    parsed_archives = []
    for file in table(data_dir, "channel_archives"):
        if name_match := re.fullmatch(
            r"channel_([1-9]\d{0,17})\.zip", file["file_name"]
        ):
            file |= {
                "channel_id": int(name_match[1]),
                "header": None,
                "records": None,
                "time_column": None,
                "times": None,
            }
            parsed_archives.append(
                file | _open(file["payload"], f"channel_{name_match[1]}")
            )
    return parsed_archives


def _open(payload: bytes, channel_column: str) -> dict:
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
    except zipfile.BadZipFile:
        return {"status": "unreadable"}
    if not archive.namelist():
        return {"status": "no_member"}
    csv = read_csv(archive.read(archive.namelist()[0]).decode())
    if not csv:
        return {"status": "unreadable"}
    header, records = csv
    result = {"status": "no_time", "header": header, "records": records}
    if time_column := next(
        (name for name in ("time", "timestamp", "date", "datetime") if name in header),
        None,
    ):
        timestamps = [
            parse_timestamp(record[header.index(time_column)]) for record in records
        ]
        result |= {
            "status": "no_value",
            "time_column": time_column,
            "times": timestamps,
        }
        if value_columns := [name for name in header if name != time_column]:
            value_index = header.index(
                channel_column if channel_column in header else value_columns[0]
            )
            result |= {
                "status": "ok",
                "readings": [
                    parse_finite_float(record[value_index]) for record in records
                ],
            }
    return result


def read_archive_samples(data_dir: str) -> list[tuple]:
    return [
        (file["delivery_id"], file["channel_id"], record_no, ts, reading)
        for file in archives(data_dir)
        if file["status"] == "ok"
        for record_no, (ts, reading) in enumerate(
            zip(file["times"], file["readings"], strict=True), 1
        )
        if ts
    ]


def read_valid_samples(data_dir: str) -> pd.DataFrame:
    samples = pd.read_parquet(Path(data_dir, "telemetry.parquet"))
    return samples[samples.ts.notna() & np.isfinite(samples.reading)]


def minute_means(samples: pd.DataFrame) -> pd.DataFrame:
    """Return mean readings pivoted to one row per minute and one column per channel."""
    return (
        samples.groupby([samples.ts.dt.floor("min"), "channel_id"])
        .reading.mean()
        .unstack()
    )


def interpolate_gaps(means: pd.DataFrame) -> pd.DataFrame:
    positions = np.arange(len(means))
    return means.apply(
        lambda series: (
            np.interp(positions, positions[series.notna()], series.dropna())
            if series.count()
            else series
        )
    )


def in_any_label(timestamps: pd.DatetimeIndex, labels: list[dict]) -> np.ndarray:
    """Return a boolean mask of the timestamps that fall within any label's interval (inclusive)."""
    mask = np.zeros(len(timestamps), bool)
    for label in labels:
        if label["start_time"] and label["end_time"]:
            mask |= (timestamps >= label["start_time"]) & (
                timestamps <= label["end_time"]
            )
    return mask


def windows(n_rows: int, length: int = 60) -> list[tuple[str, int, slice]]:
    """Return the split name, window index and row slice of every complete sliding window."""
    boundaries = [0, int(n_rows * 0.7), int(n_rows * 0.85), n_rows]
    return [
        (split, window_index, slice(start, start + length))
        for split, split_start, split_end in zip(
            ("train", "val", "test"), boundaries, boundaries[1:], strict=False
        )
        for window_index, start in enumerate(
            range(split_start, split_end - length + 1, 30)
        )
    ]


def build_model_input(data_dir: str, readings: pd.DataFrame) -> np.ndarray:
    channels = (
        pd.read_parquet(Path(data_dir, "channels.parquet"))
        .set_index("channel_id")
        .reindex(range(1, 77))
    )
    scaled = (
        (readings.reindex(columns=range(1, 77)) - channels.nominal)
        / channels.spread.clip(lower=1e-6)
    ).to_numpy()
    return np.where(np.isfinite(scaled), scaled, 0)


def layers(data_dir: str, network: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    return {
        row["layer_name"].split("/")[1]: (
            np.reshape(row["kernel"], row["kernel_shape"]),
            np.array(row["bias"]),
        )
        for row in table(data_dir, "model_layers")
        if row["layer_name"].startswith(network)
    }


def run_network(
    weights: dict, image: np.ndarray, max_activation: float = math.inf
) -> np.ndarray:
    activations = image[:, :, None]
    for name in sorted(name for name in weights if name.startswith("conv")):
        (kernel, bias), (height, width, _) = weights[name], activations.shape
        padded = np.pad(activations, [(len(kernel) // 2,) * 2] * 2 + [(0, 0)])
        conv_terms = (
            padded[i : i + height, j : j + width] @ kernel[i, j]
            for i, j in np.ndindex(kernel.shape[:2])
        )
        activations = (sum(conv_terms) + bias).clip(0, max_activation)
        if name != "conv4":
            activations = np.maximum.reduceat(activations, range(0, height, 2), axis=0)
            activations = np.maximum.reduceat(activations, range(0, width, 2), axis=1)
    hidden = (activations.ravel() @ weights["fc1"][0] + weights["fc1"][1]).clip(
        0, max_activation
    )
    return hidden @ weights["head"][0] + weights["head"][1]


def sigmoid(logit):
    return 1 / (1 + np.exp(-logit))


def auroc(scores, labels) -> float | None:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def focal_losses(scores, labels) -> np.ndarray:
    true_class_probs = np.where(
        np.asarray(labels) == 1, scores, 1 - np.asarray(scores)
    ).clip(1e-7, 1 - 1e-7)
    return -0.25 * (1 - true_class_probs) ** 2 * np.log(true_class_probs)


def sigma_clip(readings: np.ndarray) -> tuple[int, int, int, float, float]:
    inliers, n_iterations = readings, 0
    while True:
        mean = inliers.mean()
        std = max(inliers.std(), 1e-4)
        in_bounds = np.abs(inliers - mean) <= 3 * std
        if in_bounds.all():
            return n_iterations, len(inliers), len(readings) - len(inliers), mean, std
        inliers = inliers[in_bounds]
        n_iterations = n_iterations + 1
