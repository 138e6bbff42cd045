"""All numbers, addresses and secrets in these tests are synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from telegrid.llm import queries
from telegrid.llm.pseudonyms import feistel, pseudonymize
from tests.llm.plain import passes_luhn
from tests.llm.plain_pseudonyms import pseudonym
from tests.llm.texts import (
    assert_no_python_udfs,
    make_edge_case_rows,
    collect_by_doc_id,
    documents_from_texts,
    documents_from_rows,
    with_conflicting_columns,
)

SECRET = "made-up secret"

# Maps each identifier to its PII type and a validator that its pseudonym must also pass.
VALID_IDENTIFIERS = {
    "4111111111111111": ("card", passes_luhn),
    "4111 1111 1111 1111": ("card", passes_luhn),
    "3782-822463-10005": ("card", passes_luhn),
    "+1 (202) 555-0143": ("phone", re.compile(r"\+1 \([2-9]\d\d\) [2-9]").match),
    "202.555.0143": ("phone", re.compile(r"[2-9]\d\d\.[2-9]").match),
    "+1 (017) 555-0143": ("phone", re.compile(r"\+1 \([01]").match),
    "+44 20 7946 0958": ("international_phone", re.compile(r"\+44 ").match),
    "+49 30 123456": ("international_phone", re.compile(r"\+49 ").match),
    "+353 1 234 5678": ("international_phone", re.compile(r"\+353 ").match),
    "123-45-6789": (
        "social_security_number",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match,
    ),
    "192.0.2.17": ("ip_address", ipaddress.ip_address),
    "2000-02-29": ("date", lambda text: datetime.strptime(text, "%Y-%m-%d")),
    "02/29/2000": ("date", lambda text: datetime.strptime(text, "%m/%d/%Y")),
    "29.02.2000": ("date", lambda text: datetime.strptime(text, "%d.%m.%Y")),
    "25/12/1990": ("date", lambda text: datetime.strptime(text, "%d/%m/%Y")),
    "1990-12-25": ("date", lambda text: datetime.strptime(text, "%Y-%m-%d")),
    "5/6/1990": ("date", lambda text: datetime.strptime(text, "%m/%d/%Y")),
    "06.05.1990": ("date", lambda text: datetime.strptime(text, "%d.%m.%Y")),
    "1900-01-01": ("date", lambda text: "1900" <= text < "2100"),
    "2099-12-31": ("date", lambda text: "1900" <= text < "2100"),
    "Zoë.doe+7@mail.example.org": (
        "email",
        re.compile(r"[A-Z][a-z][ß-ö]\.[a-z]{3}\+\d@mail\.example\.org$").match,
    ),
    "田中@example.org": ("email", re.compile(r"[\u4E00-\u9FA5]{2}@").match),
    "محمد@example.org": ("email", re.compile(r"[\u0621-\u064A]{4}@").match),
    "x" * 70 + "@example.org": ("email", re.compile(r"[a-z]{70}@").match),
}
NEAR_MISSES = [
    *(
        "4111111111111112",
        "41111111111111111111",
        "id4111111111111111",
        "666-45-6789",
        "123-00-6789",
    ),
    *(
        "192.0.2.256",
        "192.0.02.17",
        "1.2.3.4.5",
        "2001-02-29",
        "2000-13-01",
        "102-555-0143",
        "at@home",
        "1999",
    ),
]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [*VALID_IDENTIFIERS, *NEAR_MISSES]
    results = collect_by_doc_id(
        pseudonymize(
            documents_from_texts(spark, [f"🛰 ({value})." for value in values]), SECRET
        ),
        "text",
        "replaced",
    )
    assert all(text.startswith("🛰 (") and text.endswith(").") for text, _ in results)
    return {
        value: (text[3:-2], pii_types)
        for value, (text, pii_types) in zip(values, results, strict=True)
    }


@pytest.mark.parametrize("value", VALID_IDENTIFIERS)
def test_pseudonym_differs_from_original_and_preserves_validity_and_format(
    pseudonyms, value
):
    (replacement, pii_types), (pii_type, is_valid) = (
        pseudonyms[value],
        VALID_IDENTIFIERS[value],
    )
    assert replacement != value
    assert pii_types == [pii_type]
    assert is_valid(replacement)
    assert pii_type in ("ip_address", "email") or re.sub(
        r"\d", "0", replacement
    ) == re.sub(r"\d", "0", value)


def test_near_misses_are_unchanged(pseudonyms):
    assert {value: pseudonyms[value] for value in NEAR_MISSES} == {
        value: (value, []) for value in NEAR_MISSES
    }


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    digits = {
        value: re.sub(r"\D", "", replacement)
        for value, (replacement, _) in pseudonyms.items()
    }
    assert digits["4111111111111111"] == digits["4111 1111 1111 1111"]
    assert digits["+1 (202) 555-0143"] == "1" + digits["202.555.0143"]
    assert (
        len(
            {
                VALID_IDENTIFIERS[date_str][1](pseudonyms[date_str][0])
                for date_str in ("2000-02-29", "02/29/2000", "29.02.2000")
            }
        )
        == 1
    )
    for equivalent_dates in (("25/12/1990", "1990-12-25"), ("5/6/1990", "06.05.1990")):
        assert (
            len(
                {
                    VALID_IDENTIFIERS[date_str][1](pseudonyms[date_str][0])
                    for date_str in equivalent_dates
                }
            )
            == 1
        )


def test_pseudonyms_match_reference_regardless_of_context(spark):
    rng = random.Random(0)
    card = "4111 1111 1111 1111"
    pii_types = {value: pii_type for value, (pii_type, _) in VALID_IDENTIFIERS.items()}
    pii_types |= {
        str(date(1900, 1, 1) + timedelta(days)): "date" for days in range(0, 73_049, 61)
    }
    replacements = {
        value: pseudonym(value, pii_type, SECRET)
        for value, pii_type in pii_types.items()
    } | {value: value for value in NEAR_MISSES}
    assert len(set(replacements.values())) == len(replacements)
    cases = [(f"paid {year} {{}} ok", [card]) for year in range(2015, 2035)]
    cases += [
        ("{} {} 0001", [card, card]),
        ("0001 0002 0003 {}", ["2000-02-29"]),
        ("0000 " * 30_000 + "{}", [card]),
    ]
    cases += [
        ("{} 12 people", [phone])
        for phone in ("+44 20 7946 0958", "+49 30 123456", "+353 1 234 5678")
    ]
    cases += [
        ("{} 2024", ["+44 20 7946 0958"]),
        ("请联系{}", ["Zoë.doe+7@mail.example.org"]),
    ]
    cases += [
        ("{}, é {}\n{}", [value, *rng.sample([*VALID_IDENTIFIERS, *NEAR_MISSES], 2)])
        for value in pii_types
    ]
    actual = collect_by_doc_id(
        pseudonymize(
            documents_from_texts(
                spark, [template.format(*values) for template, values in cases]
            ),
            SECRET,
        ),
        "text",
    )
    assert actual == [
        template.format(*map(replacements.get, values)) for template, values in cases
    ]


def test_unchanged_values_are_not_reported_as_replaced(spark):
    texts = [
        f"{name}@example.org"
        for name in ["_", "-.-", *"abcdefghijklmnopqrstuvwxyz0123456789"]
    ]
    actual = collect_by_doc_id(
        pseudonymize(documents_from_texts(spark, texts), SECRET), "text", "replaced"
    )
    assert all(
        pii_types == ["email"] * (output != original)
        for original, (output, pii_types) in zip(texts, actual, strict=True)
    )


def test_feistel_network_is_bijective_and_depends_on_secret(spark):
    digits = array(col("id") % 7, floor(col("id") / 7) % 13, floor(col("id") / 91))
    radices = [7, 13, 10]
    encrypted_cols = (
        feistel(digits, lit(radices), secret, "test") for secret in (SECRET, "another")
    )
    rows = spark.range(910).select(digits, *encrypted_cols).collect()
    domain, first_permutation, second_permutation = zip(
        *(map(tuple, row) for row in rows), strict=True
    )
    assert sorted(first_permutation) == sorted(second_permutation) == sorted(domain)
    assert (
        sum(
            len({a, b, c}) < 3
            for a, b, c in zip(
                domain, first_permutation, second_permutation, strict=True
            )
        )
        < 15
    )


def test_edge_case_rows_round_trip_with_same_secret(spark, capsys):
    rows = [
        *make_edge_case_rows(),
        (60, ", ".join([*VALID_IDENTIFIERS, *NEAR_MISSES] * 40)),
        (61, "born 2000-02-29T10:00:00Z"),
    ]
    pseudonymized = pseudonymize(
        with_conflicting_columns(
            documents_from_rows(spark, rows), "replaced"
        ).withColumn("old", col("text")),
        SECRET,
    )
    assert_no_python_udfs(pseudonymized, capsys)
    restored = pseudonymize(
        pseudonymized.withColumn("new", col("text")), SECRET, reverse=True
    ).collect()
    assert [row.key for row in restored] == ["mine"] * len(rows)
    assert all(row.text == row.old for row in restored)
    assert {
        row.doc_id: len(row.replaced) for row in restored if row.new != row.old
    } == {60: 40 * len(VALID_IDENTIFIERS), 61: 1}


def test_handles_empty_input_and_rejects_empty_secret(spark):
    assert pseudonymize(documents_from_texts(spark, []), SECRET).collect() == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(documents_from_texts(spark, []), "")


def test_corpus_query_replaces_only_pii(spark, corpus_dir, corpus_rows, caplog):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b[\w.]+@"
    )
    pseudonymized = dict(
        queries.pseudonymized_documents(spark, corpus_dir)
        .select("doc_id", "text")
        .collect()
    )
    n_matches = 0
    for doc_id, text in corpus_rows("documents", "doc_id", "text"):
        assert pii_pattern.split(pseudonymized[doc_id]) == pii_pattern.split(text)
        for original, replacement in zip(
            pii_pattern.findall(text),
            pii_pattern.findall(pseudonymized[doc_id]),
            strict=True,
        ):
            assert (original != replacement) == (
                not original.isdigit()
                or (passes_luhn(original) and original[0] in "23456")
            )
            pii_type = (
                "card"
                if original.isdigit()
                else (
                    "email"
                    if "@" in original
                    else "phone" if "+" in original else "ip_address"
                )
            )
            assert replacement in (
                original,
                pseudonym(original, pii_type, queries.PUBLIC_SECRET),
            )
            n_matches += 1
    assert n_matches > 20
    assert queries.SECRET_CONF_KEY in caplog.text
