"""Properties of the small helpers that run inside tasks, on generated input."""

import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telegrid.functions.tensors import from_tensor, to_tensor
from telegrid.operators.components import _merge_locally
from telegrid.sources import csv_blocks, formats
from tests import plain
from tests.awkward import build_zip

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=300
)

unquoted_fields = ["", "a", " µ ", "x\ry", "\r", "\ufeff", 'in"side']
csv_fields = st.sampled_from(
    [*unquoted_fields, '""', '"x,y"', '"two\r\nlines"', '"say ""hi"""', '"\n\n"']
)
sizes = st.sampled_from([1, 20, 2**20])
csv_lines = st.lists(csv_fields, max_size=4).map(",".join)


@deterministic_settings
@given(
    st.sampled_from(["", "\ufeff"]),
    st.lists(csv_lines),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
    sizes,
)
def test_csv_is_read_as_a_hand_written_reader_reads_it(
    mark, records, line_end, cut_off, size
):
    text = mark + line_end.join([*records, '"unclosed\n'] if cut_off else records)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_blocks, "BLOCK_BYTES", size)
        patch.setattr(formats, "KEPT_BYTES", size)
        content = formats.read_csv(io.BytesIO(text.encode()))
        expected = plain.read_csv(text)
    if expected is None:
        assert content.status == "unreadable"
    else:
        assert [name or None for name in content.header] == expected[0]
        assert [
            record for chunk in content.chunks for record in chunk.records.to_pylist()
        ] == expected[1]
        assert content.n_rows == len(expected[1])


@pytest.mark.parametrize(
    "record", ["2020-01-01 00:00:00,1.5\r\n", '"2020-01-01 00:00:00","1,\n5"\n']
)
def test_a_large_well_formed_member_goes_through_arrow_in_blocks(monkeypatch, record):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 2**14)
    monkeypatch.setattr(formats, "KEPT_BYTES", 2**16)
    by_field, records = [], csv_blocks._records
    monkeypatch.setattr(
        csv_blocks, "_records", lambda block: by_field.append(block) or records(block)
    )
    before = pa.total_allocated_bytes()
    content = formats.read_archive(
        io.BytesIO(build_zip(a="time,value\n" + record * 100_000)), allow_pickle=False
    )
    lengths, held = zip(
        *((len(chunk.records), pa.total_allocated_bytes()) for chunk in content.chunks),
        strict=True,
    )
    assert sum(lengths) == content.n_rows == 100_000
    assert max(held) - before < 2**18
    # Only the header is read field by field, once in each of the two passes.
    assert [block[:10] for block in by_field] == [b"time,value"] * 2


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_a_partition_proposes_the_lowest_rank_it_can_reach(edges):
    ends = dict(zip(("node", "other"), zip(*edges, strict=True), strict=True))
    batch = pa.record_batch(
        {end: list(map(str, nodes)) for end, nodes in ends.items()}
        | {f"{end}_rank": list(nodes) for end, nodes in ends.items()}
    )
    lowest = {node: node for edge in edges for node in edge}
    for one, other in edges * len(lowest):
        lowest[one] = lowest[other] = min(lowest[one], lowest[other])
    proposals = pa.Table.from_batches(_merge_locally(iter([batch]))).to_pylist()
    assert {int(row["source"]): int(row["target"]) for row in proposals} == lowest


def test_tensors_survive_arrow_with_their_nulls_also_when_sliced():
    tensor = np.arange(24.0).reshape(4, 3, 2)
    tensor[2, 1, 0] = np.nan
    column = from_tensor(tensor)
    assert column[2].as_py()[1] == [None, 15.0]
    np.testing.assert_array_equal(to_tensor(column.slice(1, 2)), tensor[1:3])
