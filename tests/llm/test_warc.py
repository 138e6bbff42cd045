import gzip
import hashlib
import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from telegrid.errors import StorageError
from telegrid.llm import queries, warc
from telegrid.llm.warc import WarcArchive
from telegrid.workspace import create_local_df
from tests.compare import assert_rows
from tests.llm.texts import generate_prose, with_conflicting_columns
from tests.rows import collect_sorted_tuples

SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic pages, including one URL and one body that attempt WARC header injection.
PAGES = [
    (1, "http://example.org/a", LARGE),
    (5, "http://example.org/b", LARGE),
    (5, "http://example.org/b", LARGE),
    (None, None, LARGE),
    (6, "http://example.org/c", SMALL),
    (7, "http://example.org/c", SMALL),
    (8, "http://example.org/ü \r\nWARC-Type: revisit", None),
    (9, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (10, "http://example.org/long", generate_prose("page", 400_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_archive = WarcArchive(spark, str(tmp_path_factory.mktemp("warc") / "a folder"))
    warc_archive.write(
        with_conflicting_columns(
            create_local_df(spark, PAGES, SCHEMA), "payload", "offset"
        ).repartition(2),
        file_bytes=1,
    )
    Path(warc_archive.folder, "records", "lost-attempt.warc.gz").write_bytes(
        b"made-up remains of a lost task"
    )
    return warc_archive


def test_pages_round_trip_with_duplicates_stored_as_revisits(archive):
    revisits = {1: ("revisit", 5), None: ("revisit", 5)}
    expected = [
        (page_id, *revisits.get(page_id, ("response", None)), (html or "").encode())
        for page_id, _, html in PAGES
    ]
    pages = archive.pages(archive.index())
    assert_rows(
        pages.select("page_id", "record_type", "refers_to", "payload").toArrow(),
        expected,
    )
    urls = dict(collect_sorted_tuples(pages, "page_id", "url"))
    assert (urls[8], urls[9]) == (
        "http://example.org/%C3%BC%20%0D%0AWARC-Type:%20revisit",
        None,
    )


def test_index_entries_point_to_valid_gzip_members(archive):
    headers_by_page = {}
    for entry in archive.index().collect():
        content = Path(archive.folder, "records", entry.file).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        header, block = gzip.decompress(content[entry.offset :][: entry.length]).split(
            b"\r\n\r\n", 1
        )
        headers_by_page[entry.page_id] = fields = dict(
            re.findall(r"(\S+): (\S+)", header.decode())
        )
        assert (fields["WARC-Type"], int(fields["Content-Length"]) + 4) == (
            entry.record_type,
            len(block),
        )
    assert (
        headers_by_page[1]["WARC-Refers-To"]
        == headers_by_page[5]["WARC-Record-ID"]
        != headers_by_page[1]["WARC-Record-ID"]
    )
    assert (
        headers_by_page[8]["WARC-Payload-Digest"]
        == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )


def test_revisit_resolves_response_outside_selection(archive):
    selected_df = archive.index().where("url = 'http://example.org/a'")
    assert collect_sorted_tuples(
        archive.records(selected_df), "page_id", "payload"
    ) == [(1, b"")]
    assert collect_sorted_tuples(archive.pages(selected_df), "page_id", "payload") == [
        (1, LARGE.encode())
    ]


def test_read_ranges_coalesces_only_nearby_ranges():
    content = np.random.default_rng(0).bytes(2 * warc.READ_BYTES)
    reads = []
    fake_file = SimpleNamespace(
        read_at=lambda size, offset: reads.append((offset, size))
        or content[offset : offset + size]
    )
    distant_offset = 110 + warc.GAP_BYTES + 1
    offsets = np.array(
        [0, 10, 100, distant_offset, warc.READ_BYTES - 10, warc.READ_BYTES]
    )
    members = [
        bytes(member)
        for group in warc.read_ranges(fake_file, offsets, np.full(6, 10))
        for member in group
    ]
    assert members == [content[offset : offset + 10] for offset in offsets]
    assert reads == [
        (0, 110),
        (distant_offset, 10),
        (warc.READ_BYTES - 10, 10),
        (warc.READ_BYTES, 10),
    ]


def test_empty_input_writes_empty_archive_and_overwrite_is_rejected(spark, folder):
    archive = WarcArchive(spark, folder)
    empty_df = create_local_df(spark, [], SCHEMA)
    assert archive.pages(archive.write(empty_df)).collect() == []
    with pytest.raises(StorageError, match="exists already"):
        archive.write(empty_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_corpus_pages_round_trip(spark, corpus_dir, corpus_rows):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in corpus_rows("pages", "page_id", "html")
    }
    latest_page_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads.items():
        record_fields = (
            ("response", None)
            if latest_page_ids.get(payload, page_id) == page_id
            else ("revisit", latest_page_ids[payload])
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert_rows(
        queries.archived_pages(spark, corpus_dir).drop("url").toArrow(), expected
    )


@pytest.mark.parametrize("many_hot_payloads", [False, True])
def test_revisits_of_hot_payload_are_resolved_by_multiple_tasks(
    spark, request, folder, many_hot_payloads
):
    if many_hot_payloads:
        request.getfixturevalue("no_broadcasts")
    rows = [
        (i, f"http://example.org/{i}", LARGE if i > 1 else LARGE * 2)
        for i in range(400)
    ]
    warc_archive = WarcArchive(spark, folder)
    pages = warc_archive.pages(
        warc_archive.write(create_local_df(spark, rows, SCHEMA)), slice_bytes=5_000
    )
    actual = (
        pages.withColumn("task", spark_partition_id()).toPandas().sort_values("page_id")
    )
    assert [bytes(payload).decode() for payload in actual.payload] == [
        html for *_, html in rows
    ]
    assert actual.task.value_counts().max() < len(rows) / 2


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot", [LARGE, None], ids=["copied", "empty"])
def test_pages_with_hot_payload_are_written_by_multiple_tasks(spark, folder, hot):
    rows = [(i, None, hot if i < 300 else f"{i // 2}{LARGE}") for i in range(341)]
    index = WarcArchive(spark, folder).write(
        create_local_df(spark, rows, SCHEMA).repartition(6)
    )
    expected = {i: i + 1 for i in range(300, 340, 2)} | (
        dict.fromkeys(range(299), 299) if hot else {}
    )
    assert sorted(collect_sorted_tuples(index, "page_id", "refers_to")) == [
        (i, expected.get(i)) for i in range(341)
    ]
    assert index.groupBy("file").count().agg(F.max("count")).first()[0] < len(rows) / 4
