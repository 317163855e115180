"""Queries that run each operator on its full input table with production parameters.

The data directory holds the Parquet tables ``documents``, ``benchmark``, ``labels`` and
``embeddings``. When an operator's output is as large as the corpus, the query returns digests so
that runs or implementations can be compared. The ``*_SQL`` constants are the DuckDB equivalents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.llm import bpe, line_dedup
from shipgauge.llm.columns import sanitize_text
from shipgauge.llm.decontamination import compute_benchmark_overlap
from shipgauge.llm.embedding_forest import cluster_embeddings
from shipgauge.llm.language_id import fit_language_model, identify_languages
from shipgauge.llm.sentence_spans import remove_repeated_spans
from shipgauge.llm.simhash import cluster_by_simhash
from shipgauge.llm.token_files import read_token_files, write_token_files
from shipgauge.llm.toxicity import fit_toxicity, score_toxicity
from shipgauge.llm.vocabularies import resolve_vocabulary_path
from shipgauge.sources.workspace import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold, or null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's offset, token count and token id CRC-32."""
    target = target or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, target, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming radius 3."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans and return each document's remaining text and removed ranges."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, resolve_vocabulary_path(RANKS_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        F.expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    overlap = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_HITS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT row_id, n, unnest(range(1, len(words) - n + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' '))) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM worded)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, item_id, unnest(range(first_word, first_word + n)) AS word
    FROM stretches JOIN windows USING (n, phrase)
)
SELECT id AS doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row_id) WHERE NOT is_item GROUP BY row_id, id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=5, fold=0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's main language, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=4, fold=2)
    return identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    ).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
        F.size("shares").alias("n_languages"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges, cluster and keep flag at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def kept_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its deduplicated text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_chars=10)
    ).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text("kept"), 256).alias("kept_sha256"),
    )


KEPT_LINE_DIGESTS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT doc_id, row_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10
        AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""
