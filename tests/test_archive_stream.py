"""Test that an indexed stream ingests each archive exactly once without tracking archive names on the driver."""

from pathlib import Path

from telegrid.sources.deliveries import DeliveryFolders
from telegrid.streaming.archives import ArchiveTotals, read_archive_stream
from tests.awkward import build_zip
from tests.rows import at, collect_sorted_tuples
from tests.stopping import stopped_while_publishing


def test_indexed_stream_resumes_after_crash_and_ingests_new_archives(spark, folder):
    def write_and_ingest(delivery_ids):
        for delivery_id in delivery_ids:
            (
                channels_dir := Path(
                    folder, "landing", f"delivery_{delivery_id}", "channels"
                )
            ).mkdir(parents=True)
            (channels_dir / "channel_3.zip").write_bytes(payload)
        job.catch_up(
            read_archive_stream(
                job.landing, f"{folder}/index", maxBytesPerTrigger=2 * len(payload)
            )
        )

    job = ArchiveTotals(DeliveryFolders(spark, f"{folder}/landing"), folder)
    payload = build_zip(a="time,value\n2020-01-01 00:00:00,1\n")
    with stopped_while_publishing("totals"):
        write_and_ingest(range(4))
    write_and_ingest([4])
    assert collect_sorted_tuples(job.result()) == [(3, 5, 5, at(0), at(0))]
    source_logs = [
        path.read_text()
        for path in Path(folder).glob("checkpoints/batches/sources/0/[0-9]*")
    ]
    assert [".zip" in log for log in source_logs] == [False] * 3
