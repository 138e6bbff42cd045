"""A per-channel autoregressive forecaster fitted by ridge regression."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from telegrid.errors import MissingDataError
from telegrid.functions.tensors import to_tensor
from telegrid.models.tasks import map_tensors, to_input_tensor, sum_over_partitions
from telegrid.workspace import create_local_df

# Input values per chunk. A task keeps several double-precision copies of a chunk in memory at once.
STEP_VALUES = 2**20

_SCHEMA = "channel_id bigint, input_limit double, coefficients array<array<double>>"


@dataclass(frozen=True)
class Autoregression:
    """An autoregressive model over z-scores clipped to ``input_limit``.

    ``coefficients`` is indexed by ``[channel][input row or intercept][target row]``.
    """

    coefficients: np.ndarray
    input_limit: float

    @classmethod
    def fit(
        cls, pairs: DataFrame, reg_param: float, input_limit: float
    ) -> "Autoregression":
        """Solve the normal equations, accumulated in a single pass over checkpointed ``x``, ``y`` pairs."""
        shape = pairs.selectExpr("size(x[0])", "size(x) + 1").first()
        if shape is None:
            raise MissingDataError(
                "There is no training pair to fit a forecaster on: the timeline is too short."
            )
        n_channels, n_inputs = shape
        chunk_size = max(1, STEP_VALUES // max(n_channels * n_inputs, 1))

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for chunk in (
                batch.slice(i, chunk_size)
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            ):
                design = _build_design_matrix(to_input_tensor(chunk["x"]), input_limit)
                targets = to_input_tensor(chunk["y"])
                yield (
                    design.swapaxes(1, 2)
                    @ np.dstack([design, np.moveaxis(targets, 2, 0)])
                ).ravel()

        products = sum_over_partitions(
            pairs.select("x", "y"), compute_partial_sums
        ).reshape(n_channels, n_inputs, -1)
        gram = products[..., :n_inputs]
        moments = products[..., n_inputs:]
        n_pairs = gram[0, -1, -1]
        return cls(
            np.linalg.solve(gram + reg_param * n_pairs * np.eye(n_inputs), moments),
            input_limit,
        )

    @classmethod
    def load(cls, table: DataFrame) -> "Autoregression":
        """Load a model from a table created by ``to_table``."""
        rows = table.toArrow().sort_by("channel_id")
        return cls(to_tensor(rows["coefficients"]), rows["input_limit"][0].as_py())

    def to_table(self, spark: SparkSession, channel_ids: tuple[int, ...]) -> DataFrame:
        """Return a DataFrame with one row of coefficients per channel."""
        per_channel = zip(channel_ids, self.coefficients.tolist(), strict=True)
        return create_local_df(
            spark,
            [(channel, self.input_limit, coefs) for channel, coefs in per_channel],
            _SCHEMA,
        )

    def predict(self, windows: Column) -> Column:
        """Forecast the rows that follow each window, indexed by ``[row][channel]``."""

        def forecast(inputs: np.ndarray) -> np.ndarray:
            return np.moveaxis(
                _build_design_matrix(inputs, self.input_limit) @ self.coefficients, 0, 2
            ).astype(np.float32)

        return map_tensors(forecast, windows, "array<array<float>>")


def _build_design_matrix(windows: np.ndarray, limit: float) -> np.ndarray:
    """Arrange clipped inputs as ``[channel][window][row]`` and append an intercept column of ones."""
    return np.pad(
        np.moveaxis(windows.clip(-limit, limit), 2, 0),
        ((0, 0), (0, 0), (0, 1)),
        constant_values=1,
    )
