"""Convolutional networks: architectures, weight storage, and inference on a column of windows."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from telegrid.errors import ModelError
from telegrid.models.tasks import map_tensors
from telegrid.sources import files
from telegrid.sources.tables import SCHEMAS
from telegrid.workspace import create_local_df

# Inference batch size, small enough for the convolution patches to fit in the CPU cache.
WINDOWS_PER_STEP = 8


class Layer(NamedTuple):
    """A convolution with a square kernel of ``size``, or a dense layer if None. ``pooled`` adds 2x2 max pooling."""

    name: str
    outputs: int
    size: int | None = None
    pooled: bool = False


@dataclass(frozen=True)
class Architecture:
    """The layers applied to a ``rows`` x ``channels`` image. Hidden layers clamp their output to [0, ceiling]."""

    name: str
    layers: tuple[Layer, ...]
    ceiling: float = math.inf
    rows: int = 60
    channels: int = 76

    def kernel_shapes(self) -> dict[str, tuple[int, ...]]:
        """Return each layer's kernel shape, keyed by stored layer name."""
        height = self.rows
        width = self.channels
        depth = 1
        shapes = []
        for layer in self.layers:
            if layer.size:
                shapes.append((layer.size, layer.size, depth, layer.outputs))
            else:
                shapes.append((height * width * depth, layer.outputs))
                height = width = 1
            if layer.pooled:
                height = math.ceil(height / 2)
                width = math.ceil(width / 2)
            depth = layer.outputs
        return {
            f"{self.name}/{layer.name}": shape
            for layer, shape in zip(self.layers, shapes, strict=True)
        }


# The architectures and input channels that the stored weights expect.
_BACKBONE = (
    Layer("conv1", 16, 5, pooled=True),
    Layer("conv2", 32, 3, pooled=True),
    Layer("conv3", 64, 3, pooled=True),
)
CLASSIFIER = Architecture(
    "classifier", (*_BACKBONE, Layer("fc1", 64), Layer("head", 1))
)
FORECASTER = Architecture(
    "forecaster",
    (*_BACKBONE, Layer("conv4", 64, 1), Layer("fc1", 64), Layer("head", 2280)),
    6.0,
)
STORED_CHANNELS = tuple(range(1, CLASSIFIER.channels + 1))


@dataclass(frozen=True)
class Network:
    """An architecture with weights. ``output_steps`` and ``levels`` are set once activations are quantized."""

    architecture: Architecture
    kernels: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]
    output_steps: tuple[float, ...] = ()
    levels: int = 0

    @classmethod
    def load(cls, layers_df: DataFrame, architecture: Architecture) -> "Network":
        """Load weights from a table, raising a ``ModelError`` that lists any missing or invalid layers."""
        shapes = architecture.kernel_shapes()
        table = layers_df.filter(col("layer_name").isin(*shapes)).toArrow()
        row_indices = {
            name: i for i, name in enumerate(table["layer_name"].to_pylist())
        }
        errors = [f"{name} is missing" for name in shapes if name not in row_indices]
        kernels = []
        biases = []
        for name in filter(row_indices.__contains__, shapes):
            stored_shape, kernel, bias = (
                table[column][row_indices[name]].values.to_numpy(zero_copy_only=False)
                for column in ("kernel_shape", "kernel", "bias")
            )
            shape = shapes[name]
            actual = (tuple(stored_shape.tolist()), kernel.size, bias.size)
            if actual != (shape, math.prod(shape), shape[-1]):
                errors.append(
                    "{} should be {} but is {} with {} weights and {} biases".format(
                        name, shape, *actual
                    )
                )
            elif not (np.isfinite(kernel).all() and np.isfinite(bias).all()):
                errors.append(f"{name} has weights that are not finite")
            else:
                kernels.append(kernel.reshape(shape))
                biases.append(bias)
        if errors:
            raise ModelError(
                f"The stored {architecture.name} cannot be used: {'; '.join(errors)}."
            )
        return cls(architecture, tuple(kernels), tuple(biases))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the ``layers`` table in the format ``load`` expects, then the activation quantization parameters."""
        layers = zip(
            self.architecture.kernel_shapes(), self.kernels, self.biases, strict=True
        )
        rows = [
            (name, kernel.shape, kernel.ravel(), bias) for name, kernel, bias in layers
        ]
        files.write_table(
            create_local_df(spark, rows, SCHEMAS["model_layers"]), f"{model_dir}/layers"
        )
        files.write_json(
            spark,
            f"{model_dir}/activations.json",
            {"steps": self.output_steps, "levels": self.levels},
        )

    @classmethod
    def load_saved(
        cls, spark: SparkSession, model_dir: str, architecture: Architecture
    ) -> "Network":
        """Load a network written by ``save``."""
        if not files.exists(spark, f"{model_dir}/activations.json"):
            raise ModelError(f"There is no saved {architecture.name} in {model_dir}.")
        activations = files.read_json(spark, f"{model_dir}/activations.json")
        network = cls.load(
            spark.read.schema(SCHEMAS["model_layers"]).parquet(f"{model_dir}/layers"),
            architecture,
        )
        return replace(
            network,
            output_steps=tuple(activations["steps"]),
            levels=activations["levels"],
        )

    def predict(self, windows: Column) -> Column:
        """Return the flattened network output for each ``[row][channel]`` window. Null inputs are treated as 0."""
        return map_tensors(self.forward, windows, "array<double>", WINDOWS_PER_STEP)

    def score(self, windows: Column) -> Column:
        """Return a classifier's anomaly probability for each window."""
        return (1 / (1 + exp(-self.predict(windows)[0]))).alias("score")

    def activation_peaks(self, windows: Column) -> Column:
        """Return the maximum activation of every hidden layer for each window."""

        def compute_peaks(images: np.ndarray) -> np.ndarray:
            *hidden_outputs, _ = self._run(images)
            return np.stack(
                [
                    output.reshape(len(images), -1).max(axis=1)
                    for output in hidden_outputs
                ],
                axis=1,
            )

        return map_tensors(compute_peaks, windows, "array<double>", WINDOWS_PER_STEP)

    def quantized(
        self,
        activation_ranges: list[float],
        input_weight_bits: int = 8,
        weight_bits: int = 4,
        activation_bits: int = 4,
    ) -> "Network":
        """Return a quantized copy of the network that simulates low-precision hardware.

        Weights use symmetric quantization with one scale per output. Each hidden layer's activations are
        quantized uniformly from 0 to its entry in ``activation_ranges``.
        """
        bits = [input_weight_bits] + [weight_bits] * (len(self.kernels) - 1)
        levels = 2**activation_bits - 1
        steps = tuple(
            max_activation / levels or 1.0 for max_activation in activation_ranges
        )
        return replace(
            self,
            kernels=tuple(map(_quantize_weights, self.kernels, bits)),
            output_steps=steps,
            levels=levels,
        )

    def forward(self, images: np.ndarray) -> np.ndarray:
        """Run a forward pass on a batch of images and return the last layer's output."""
        *_, output = self._run(images)
        return output

    def _run(self, images: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each layer's output in order."""
        inputs = images[..., None]
        layers = self.architecture.layers
        for i, (layer, kernel, bias) in enumerate(
            zip(layers, self.kernels, self.biases, strict=True)
        ):
            patches = _extract_patches(inputs, layer)
            linear = patches @ kernel.reshape(-1, layer.outputs).astype(
                patches.dtype, copy=False
            )
            linear = linear.reshape(*inputs.shape[:3], -1) if layer.size else linear
            output = (_max_pool(linear) if layer.pooled else linear) + bias
            if layer is not layers[-1]:
                output = output.clip(0, self.architecture.ceiling)
                if self.levels:
                    output = (output / self.output_steps[i]).round().clip(
                        0, self.levels
                    ) * self.output_steps[i]
            yield output
            inputs = output


def _extract_patches(images: np.ndarray, layer: Layer) -> np.ndarray:
    """Flatten each receptive field into a row (im2col) so the layer is a single matrix multiplication."""
    if not layer.size:
        return images.reshape(len(images), -1)
    padding = (layer.size // 2,) * 2
    views = sliding_window_view(
        np.pad(images, ((0, 0), padding, padding, (0, 0))),
        (layer.size,) * 2,
        axis=(1, 2),
    )
    return np.moveaxis(views, 3, -1).reshape(-1, layer.size**2 * images.shape[-1])


def _pooling_slices(images: np.ndarray) -> list[np.ndarray]:
    return [images[:, row::2, column::2] for row in (0, 1) for column in (0, 1)]


def _max_pool(images: np.ndarray) -> np.ndarray:
    first_slice, *other_slices = _pooling_slices(images)
    pooled = first_slice.copy()
    for pool_slice in other_slices:
        overlap = pooled[:, : pool_slice.shape[1], : pool_slice.shape[2]]
        np.maximum(overlap, pool_slice, out=overlap)
    return pooled


def _quantize_weights(kernel: np.ndarray, bits: int) -> np.ndarray:
    scale = np.abs(kernel).reshape(-1, kernel.shape[-1]).max(axis=0) / (
        2 ** (bits - 1) - 1
    )
    return (kernel / np.where(scale > 0, scale, 1)).round() * scale
