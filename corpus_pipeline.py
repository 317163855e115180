"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the output of the previous stage and the input table directory.
Stage output is checkpointed to shared storage as Parquet to avoid recomputation, and is deleted
once the next stage completes. Every stage except the last preserves its input columns, regardless
of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.llm import bpe
from shipgauge.llm.decontamination import drop_contaminated
from shipgauge.llm.language_id import fit_language_model, filter_by_language
from shipgauge.llm.line_dedup import drop_repeated_lines
from shipgauge.llm.queries import RANKS_FILE, read_table
from shipgauge.llm.simhash import drop_near_duplicates
from shipgauge.llm.vocabularies import resolve_vocabulary_path
from shipgauge.session import create_session
from shipgauge.sources.workspace import iterate


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the ``lang`` labels.

    Texts that are null or contain no letters are dropped. Unlabelled documents are scored like any
    other; if no document is labelled, the model has no languages and all rows are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs), min_score=0.5)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower id, and update ``n_chars``.

    No rows are dropped. A text becomes empty if all its lines are removed; a null text stays null.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Each row is checked independently. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text, returning ``doc_id``, ``n_tokens``, ``ids`` and a round-trip flag.

    Null and empty texts produce no token ids.
    """
    return bpe.encode_texts(docs, resolve_vocabulary_path(RANKS_FILE))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir`` and return the token ids of the retained documents."""
    stages = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return iterate(read_table(spark, sf_dir, "documents"), stages)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(create_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
