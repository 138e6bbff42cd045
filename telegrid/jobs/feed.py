"""Training data export: windows are permuted for each epoch and written as shards of whole batches.

A window's position in an epoch is a keyed permutation of its id, so the order is deterministic and needs no
global sort. The trainer reads the shards without Spark and can resume at any batch.
"""

import itertools
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, flatten, lit, xxhash64

from telegrid.functions.arrays import array_literal
from telegrid.functions.permutations import permute
from telegrid.functions.times import floor_div
from telegrid.jobs.dataset import WindowDataset
from telegrid.operators.windows import BATCH_SIZE, class_balance
from telegrid.sources import files
from telegrid.workspace import run_in_parallel, get_parallelism

BATCHES_PER_SHARD = 32

# An epoch is repartitioned by shard if a shard could otherwise span more files than this.
MAX_SHARD_FILES = 64

_FEED_SCHEMA = (
    "epoch_no int, window_id bigint, order_no bigint, batch_id bigint, label int, weight double,"
    " features array<float>, shard bigint"
)


class TrainingFeed:
    """Epochs of a dataset's train split, stored in ``folder``. Binary labels get inverse-frequency weights, others 1."""

    def __init__(
        self,
        dataset: WindowDataset,
        folder: str,
        batch_size: int = BATCH_SIZE,
        seed: int = 0,
        shard_batches: int = BATCHES_PER_SHARD,
    ) -> None:
        self.spark = dataset.spark
        self.folder = folder
        self._train = dataset.split("train")
        self.batch_size = batch_size
        self.seed = seed
        self.shard_batches = shard_batches
        manifest = dataset.manifest()
        self._weight = lit(1.0)
        self.n_windows = manifest["shapes"]["train"][0]
        if manifest["label_mode"] == "binary":
            balance = class_balance(self._train).filter(col("split") == "train").first()
            self._weight = lit([balance.weight_normal, balance.weight_anomalous])[
                col("label")
            ]
        settings = {
            "dataset": manifest,
            "batch_size": batch_size,
            "shard_batches": shard_batches,
            "seed": seed,
        }
        files.record(self.spark, f"{folder}/settings.json", settings)
        files.make_folder(self.spark, f"{folder}/epochs")

    def epochs(self, epoch_nos: Iterable[int]) -> DataFrame:
        """Return one flattened row per window and epoch, with ``order_no``, ``batch_id``, ``shard`` and ``weight``."""
        order_no = permute(
            col("window_id"),
            max(self.n_windows, 1),
            xxhash64(lit(self.seed), "epoch_no"),
        )
        return (
            self._train.select(
                "window_id",
                "label",
                self._weight.alias("weight"),
                flatten("x").alias("features"),
            )
            .withColumn("epoch_no", explode(array_literal(epoch_nos, "int")))
            .withColumn("order_no", order_no)
            .withColumn("batch_id", floor_div(col("order_no"), self.batch_size))
            .withColumn("shard", floor_div(col("batch_id"), self.shard_batches))
        )

    def deliver(self, epoch_nos: Iterable[int]) -> None:
        """Write the requested epochs that do not exist yet. Each epoch is published atomically.

        Each task reads roughly one shard's worth of cached windows and writes them directly to their shard folders,
        which avoids shuffling the features for every epoch.
        """
        existing = files.glob_paths(self.spark, f"{self.folder}/epochs", "epoch_no=*")
        if not (
            missing := {
                epoch_no: name
                for epoch_no in epoch_nos
                if (name := f"epoch_no={epoch_no}") not in existing
            }
        ):
            return
        staging_dir = f"{self.folder}/_pending-{uuid.uuid4().hex}"
        n_shards = max(
            1, math.ceil(self.n_windows / self.batch_size / self.shard_batches)
        )

        def write_epoch(epoch_no: int, name: str) -> None:
            rows = self.epochs([epoch_no]).drop("epoch_no")
            partitioned = (
                rows.coalesce(n_shards)
                if n_shards <= MAX_SHARD_FILES
                else rows.repartition(n_shards, "shard")
            )
            writer = partitioned.sortWithinPartitions("shard", "order_no").write.option(
                "parquet.enable.dictionary", False
            )
            writer.partitionBy("shard").parquet(f"{staging_dir}/{name}")
            files.publish(
                self.spark, f"{staging_dir}/{name}", f"{self.folder}/epochs/{name}"
            )

        for epoch_group in itertools.batched(
            missing.items(), math.ceil(get_parallelism(self.spark) / n_shards) + 1
        ):
            run_in_parallel(
                self.spark, *(partial(write_epoch, *epoch) for epoch in epoch_group)
            )

    def delivered(self) -> DataFrame:
        """Read all published epochs."""
        return self.spark.read.schema(_FEED_SCHEMA).parquet(f"{self.folder}/epochs")


class Batch(NamedTuple):
    """The input for one training step. ``features`` has the shape of the dataset's windows, with NaN for null."""

    epoch_no: int
    batch_id: int
    window_ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def read_batches(uri: str, epoch_no: int = 1, batch_id: int = 0) -> Iterator[Batch]:
    """Yield batches in order from the feed at a URI or absolute path, from the given batch until an epoch is missing.

    Shards are loaded one at a time. To resume after a batch, pass its ``epoch_no`` and its ``batch_id`` plus one.
    """
    file_system, folder = fs.FileSystem.from_uri(uri)
    with file_system.open_input_stream(f"{folder}/settings.json") as stream:
        settings = json.load(stream)
    (n_windows, *shape), batch_size = (
        settings["dataset"]["shapes"]["train"],
        settings["batch_size"],
    )
    for epoch in itertools.count(epoch_no):
        epoch_folder = f"{folder}/epochs/epoch_no={epoch}"
        if file_system.get_file_info(epoch_folder).type == fs.FileType.NotFound:
            return
        remaining_ids = range(
            batch_id if epoch == epoch_no else 0, math.ceil(n_windows / batch_size)
        )
        for shard, batch_ids in itertools.groupby(
            remaining_ids, lambda batch_no: batch_no // settings["shard_batches"]
        ):
            shard_table = pq.read_table(
                f"{epoch_folder}/shard={shard}",
                filesystem=file_system,
                partitioning=None,
            )
            sort_indices = np.argsort(shard_table["order_no"].to_numpy())
            for batch_no in batch_ids:
                batch = shard_table.take(
                    sort_indices[batch_no % settings["shard_batches"] * batch_size :][
                        :batch_size
                    ]
                )
                features = (
                    batch["features"]
                    .combine_chunks()
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                )
                window_ids, labels, weights = (
                    batch[name].to_numpy() for name in ("window_id", "label", "weight")
                )
                yield Batch(
                    epoch,
                    batch_no,
                    window_ids,
                    features.reshape(len(batch), *shape),
                    labels,
                    weights,
                )
