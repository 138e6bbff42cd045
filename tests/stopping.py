"""Helpers for feeding rows to a streaming job and simulating a crash when a job commits."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from telegrid.sources import files
from telegrid.streaming.base import read_sample_stream
from tests.rows import make_samples


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_while_publishing(table: str, *, after: bool = False):
    """Simulate a crash just before a commit to ``table`` becomes visible, or just after if ``after`` is set."""
    original_write_json = files.write_json

    def write_json_with_crash(spark, path, content):
        if after or f"/{table}/_versions/" not in path:
            original_write_json(spark, path, content)
        if f"/{table}/_versions/" in path:
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_json", write_json_with_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def ingest_rows(job, rows):
    if rows:
        make_samples(job.spark, rows).write.mode("append").parquet(
            f"{job.folder}/landing"
        )
    job.catch_up(read_sample_stream(job.spark, f"{job.folder}/landing"))
