"""Pipeline that cleans and tokenizes raw documents for training.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is checkpointed as
Parquet in the cluster's shared directory, so losing an executor requires recomputing at most one stage. Null texts
stay null until the last stage, which treats them as empty strings. The other stages pass through any columns
outside the ``documents`` schema unchanged. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from telegrid.llm import byte_bpe, toxicity
from telegrid.llm.corpus import read_table
from telegrid.llm.decontamination import decontaminate
from telegrid.llm.encoding import resolve_tokenizer_path
from telegrid.llm.jaccard_join import deduplicate_by_similarity
from telegrid.llm.queries import BYTE_VOCABULARY, train_toxicity_model
from telegrid.llm.secret_scan import redact_secrets
from telegrid.session import create_session
from telegrid.sources.files import write_table
from telegrid.workspace import new_run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop the documents it classifies as toxic."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each cluster."""
    return deduplicate_by_similarity(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%, and remove the overlapping text from the rest."""
    return _update_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No documents are dropped."""
    return _update_char_counts(redact_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as byte-level ``token_ids`` and flag whether they decode to the exact original text."""
    encoded = byte_bpe.encode(
        docs, resolve_tokenizer_path(BYTE_VOCABULARY), ("token_ids", "decoded_bytes")
    )
    is_lossless = col("decoded_bytes") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        n_tokens,
        "token_ids",
        is_lossless.alias("decodes_exactly"),
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secrets", hide_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the output of the last stage."""
    run_dir = new_run_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "corpus", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the token ids")
    arguments = parser.parse_args()
    write_table(run(create_session(), arguments.corpus), arguments.out)
