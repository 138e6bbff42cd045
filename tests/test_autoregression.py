"""Test that fitting the autoregressive model uses bounded memory regardless of input batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from telegrid.functions.tensors import from_tensor
from telegrid.models import autoregression
from telegrid.workspace import create_local_df


def test_fit_aggregates_large_batch_with_bounded_memory(spark, monkeypatch):
    x = np.random.default_rng(0).normal(size=(4_000, 60, 40)).astype(np.float32)
    batch = pa.record_batch({"x": from_tensor(x), "y": from_tensor(2 * x[:, -1:])})
    peak_bytes = []

    def sum_locally(_pairs, partition_fn):
        tracemalloc.start()
        total = sum(partition_fn([batch]))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return total

    monkeypatch.setattr(autoregression, "sum_over_partitions", sum_locally)
    pairs = create_local_df(
        spark, [(x[0].tolist(), [])], "x array<array<float>>, y array<array<float>>"
    )
    expected = np.zeros((40, 61, 1))
    expected[:, 59] = 2
    np.testing.assert_allclose(
        autoregression.Autoregression.fit(pairs, 0, 99).coefficients,
        expected,
        atol=1e-9,
    )
    assert peak_bytes[0] < 2**26
