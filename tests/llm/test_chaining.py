"""Test chaining text rewrites into Python-side operators, with no intermediate write and the text dropped afterwards."""

import pytest

from telegrid.llm import byte_bpe, fill_in_middle, quality, winnowing
from telegrid.llm.decontamination import decontaminate, find_contamination
from telegrid.llm.encoding import resolve_tokenizer_path
from telegrid.llm.periodic_runs import find_runs
from telegrid.llm.pseudonyms import pseudonymize
from telegrid.llm.queries import BYTE_VOCABULARY
from telegrid.llm.secret_scan import redact_secrets
from telegrid.workspace import materialize, create_local_df
from tests.llm.texts import collect_by_doc_id, documents_from_texts, generate_prose

# The credential and email address are fake.
TEXTS = [
    f"{generate_prose(1, 400)}\npassword=notarealone nobody@example.org leaked test item {generate_prose(2, 20)}",
    None,
]


def make_benchmark(df):
    return create_local_df(
        df.sparkSession, [(1, "leaked test item")], "item_id bigint, text string"
    )


REWRITE_OPERATORS = {
    "secrets": redact_secrets,
    "pseudonyms": lambda df: pseudonymize(df, "made up"),
    "benchmark": lambda df: decontaminate(df, make_benchmark(df)),
}
READ_ONLY_OPERATORS = {
    "token_ids": lambda df: byte_bpe.encode(
        df, resolve_tokenizer_path(BYTE_VOCABULARY)
    ),
    "own": lambda df: winnowing.fingerprint(df, {"own": "text"}),
    "n_hit": lambda df: find_contamination(df, make_benchmark(df)),
    "n_units": fill_in_middle.transform,
    "collapsed": find_runs,
}


@pytest.mark.parametrize("name", REWRITE_OPERATORS)
def test_chained_operators_match_materialized_steps(spark, name):
    rewritten_df = REWRITE_OPERATORS[name](
        materialize(documents_from_texts(spark, TEXTS, 1))
    )
    materialized_df = materialize(rewritten_df)
    assert collect_by_doc_id(materialized_df, "text") != TEXTS
    for column, operator in READ_ONLY_OPERATORS.items():
        assert collect_by_doc_id(operator(rewritten_df), column) == collect_by_doc_id(
            operator(materialized_df), column
        )
    assert quality.score(materialized_df, quality.train(rewritten_df)).count() == len(
        TEXTS
    )
