"""Queries that run each operator on a corpus directory with standard settings and return easily compared columns."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from telegrid.functions.times import floor_div
from telegrid.llm import byte_bpe, fill_in_middle, quality, toxicity
from telegrid.llm.corpus import is_held_out, read_table
from telegrid.llm.decontamination import find_contamination
from telegrid.llm.encoding import resolve_tokenizer_path
from telegrid.llm.jaccard_join import assign_similarity_classes
from telegrid.llm.mixing import SourceMixture, assign_weights_round_robin
from telegrid.llm.periodic_runs import find_runs
from telegrid.llm.pseudonyms import pseudonymize
from telegrid.llm.secret_scan import KINDS, find_secrets
from telegrid.llm.token_store import read_token_store, write_token_store
from telegrid.llm.warc import WarcArchive
from telegrid.workspace import new_run_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

SOURCE_WEIGHTS = (1, 2, 3)

SECRET_CONF_KEY = "spark.telegrid.pseudonyms.secret"
PUBLIC_SECRET = "anyone can reverse pseudonyms made with this"


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding those held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    scored = toxicity.score(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    likelihood_cols = "toxic_log_likelihood", "ordinary_log_likelihood"
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        *likelihood_cols,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents sharing 80% of their 5-word shingles with it."""
    return assign_similarity_classes(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether to keep it."""
    documents = read_table(spark, data_dir, "documents")
    return quality.score(documents, quality.train(documents)).select(
        "doc_id", "score", "keep", "posterior"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each page with its payload size and digest."""
    archive = WarcArchive(spark, new_run_path(spark, "warc"))
    pages = archive.pages(archive.write(read_table(spark, data_dir, "pages")))
    payload_cols = length("payload").cast("bigint").alias("payload_bytes"), sha1(
        "payload"
    ).alias("payload_digest")
    return pages.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document. Anyone can reverse the result unless ``SECRET_CONF_KEY`` is configured."""
    secret = spark.conf.get(SECRET_CONF_KEY, PUBLIC_SECRET)
    if secret == PUBLIC_SECRET:
        logging.getLogger(__name__).warning(
            "Anyone can reverse these pseudonyms. Set %s to a secret.", SECRET_CONF_KEY
        )
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), secret)
    return pseudonymized.select(
        "doc_id", "text", size("replaced").cast("bigint").alias("n_replaced")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through a token store and return each one's offset, token count and checksum."""
    store_path = new_run_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_store(
        documents,
        resolve_tokenizer_path(WORD_VOCABULARY),
        store_path,
        END_ID,
        by_word=True,
    )
    checksum = crc32("packed_ids").alias("ids_crc32")
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, counts by kind, and a digest of the regex-based spans."""

    def count_by_kind(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    *pattern_kinds, random_kind = KINDS
    pattern_spans = F.filter("secrets", lambda span: span["kind"] != random_kind)
    return find_secrets(
        read_table(spark, data_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *map(count_by_kind, pattern_kinds),
        sha2(_format_structs(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs("secrets", "kind", "start", "end").alias("spans"),
        count_by_kind(random_kind),
    )


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, digests of the IDs and decoded bytes, and last token end offset."""
    documents = read_table(spark, data_dir, "documents")
    output_cols = ("packed_ids", "decoded_bytes", "token_ends")
    return byte_bpe.encode(
        documents, resolve_tokenizer_path(BYTE_VOCABULARY), output_cols
    ).select(
        "doc_id",
        size("token_ends").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("token_ends", lit(-1))).alias("last_token_end"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document covered by benchmark 13-grams, and a summary of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_structs("spans", "start", "end").alias("spans"),
    )


def middle_last_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle.transform(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fill_in_middle.restore(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, first longest run, and digests of all runs and the collapsed text."""

    def pick_longer(longest: Column, run: Column) -> Column:
        return when(run["length"] > longest["length"], run).otherwise(longest)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    with_runs = find_runs(documents.select("doc_id", "text"))
    return with_runs.withColumn(
        "longest", aggregate("runs", get("runs", 0), pick_longer)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        floor_div(1_000 * col("longest.length"), col("longest.period")).alias(
            "exponent_milli"
        ),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mixture with round-robin source weights 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    return SourceMixture(
        documents, assign_weights_round_robin(documents, *SOURCE_WEIGHTS)
    ).usage()


def _format_structs(structs: Column | str, *fields: str) -> Column:
    return array_join(
        transform(
            structs, lambda struct: concat_ws(":", *(struct[name] for name in fields))
        ),
        ",",
    )
