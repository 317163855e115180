"""Score document toxicity from the clauses matched by ``abuse_grammar``.

The grammar works without training. Labelled documents are used to learn insults missing from its
lexicon, in any language, and to calibrate the mapping from clause weights to a probability.

Insults are learned from two kinds of binary feature (the ``sign`` column): presence of a word or
stem in a text, and its recurrence. Recurrence features catch insults that also have a benign
meaning and therefore appear as one-off mentions in non-toxic text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.llm.abuse_grammar import (
    STEM_LENGTHS,
    STEM_WILDCARD,
    Lexicon,
    WordClass,
    get_lexicon_keys,
    tokens,
)
from shipgauge.llm.columns import sanitize_text
from shipgauge.llm.tasks import map_column, map_partitions
from shipgauge.sources.workspace import materialize, temporary_steps

# A term is learned as an insult only if this fraction of documents with its feature is toxic,
MIN_PRECISION = 0.9
# the Wilson lower bound at this z-score exceeds the base rate,
WILSON_Z_SCORE = 3.0
# and it either is the top-ranked feature in this many documents,
MIN_VOTES = 2
# or is a whole word that co-occurs with this many distinct top-ranked features,
MIN_COOCCURRING_TERMS = 5
# or occurs in this many distinct documents (by MinHash), not outnumbered by their near-duplicates.
MIN_SOURCES = 6
# A term is recurrent if it occurs at least twice, and at least once per this many words.
RECURRENCE_WORDS = 200
PASSAGE_CHARS = 1000

_RECURRENCE_SUFFIX = "+"
_COUNTS_PER_FLUSH = 500_000
_PRIOR_STRENGTH = 0.2
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds are ``intercept + slope * ln(1 + evidence) + density_slope * ln(1 + density)``.

    Evidence is the total weight of a document's clauses. Density is evidence per ``PASSAGE_CHARS``
    characters, and equals evidence for shorter texts. With the untrained defaults, one targeted
    insult, one targeted threat or two untargeted insults are needed to reach a probability of 0.5.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    intercept: float = -3.0
    slope: float = 3.0
    density_slope: float = 0.0


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, matched ``clauses``, ``evidence``, ``density`` and ``score``.

    The score depends only on a row's text, so duplicates and rows with a null id are scored
    normally. Null or empty text has no clauses and gets the zero-evidence score.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)

    def match_clauses(texts: pa.Array) -> list[Sequence]:
        clauses = [
            list(lexicon.value.matched_clauses(text)) for text in texts.to_pylist()
        ]
        evidence = np.array(
            [sum(weight for _, _, weight in matches) for matches in clauses], float
        )
        passage_counts = np.maximum(pc.utf8_length(texts).to_numpy() / PASSAGE_CHARS, 1)
        return [clauses, evidence, evidence / passage_counts]

    clause_type = "struct<start: int, end: int, weight: double>"
    schema = f"clauses array<{clause_type}>, evidence double, density double"
    log_odds = model.intercept + model.slope * F.log1p("evidence")
    log_odds += model.density_slope * F.log1p("density")
    matched_df = map_column(docs, sanitize_text(), match_clauses, schema, keep)
    return matched_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _extract_features(text: str) -> list[str]:
    """Return a text's distinct words and stems, plus a suffixed feature for each recurrent one."""
    words = tokens(text)
    counts = Counter(words)
    for length in STEM_LENGTHS:
        counts.update(
            [word[:length] + STEM_WILDCARD for word in words if length <= len(word)]
        )
    min_count = max(len(words) / RECURRENCE_WORDS, 2)
    return [
        *counts,
        *(
            term + _RECURRENCE_SUFFIX
            for term, count in counts.items()
            if count >= min_count
        ),
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield partial counts of the non-toxic and toxic documents containing each feature."""
    counts_by_label = Counter(), Counter()

    def flush() -> Iterator[list]:
        for label, counter in enumerate(counts_by_label):
            yield [list(counter), np.full(len(counter), label), list(counter.values())]
            counter.clear()

    for batch in batches:
        for row in batch.to_pylist():
            counts_by_label[row["toxic"]].update(_extract_features(row["text"]))
        if sum(map(len, counts_by_label)) > _COUNTS_PER_FLUSH:
            yield from flush()
    yield from flush()


def _wilson_lower_bound(successes: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = WILSON_Z_SCORE
    margin = z * F.sqrt(successes * (total - successes) / total + z * z / 4)
    return (successes + z * z / 2 - margin) / (total + z * z)


def _is_word(feature: Column) -> Column:
    return ~(feature.endswith(STEM_WILDCARD) | feature.endswith(_RECURRENCE_SUFFIX))


def _select_candidate_features(train_df: DataFrame, max_entries: int) -> list[str]:
    """Return features that predict toxicity, ranked by Wilson lower bound, then specificity."""
    counts_df = map_partitions(
        train_df, _count_features, "sign string, toxic int, docs bigint"
    )
    totals_df = counts_df.groupBy("sign").agg(
        F.sum(F.col("docs") * F.col("toxic")).alias("hits"),
        F.sum("docs").alias("total"),
    )
    hits = F.col("hits")
    total = F.col("total")
    feature = F.col("sign")
    lower_bound = _wilson_lower_bound(hits, total)
    base_rate = train_df.agg(F.avg("toxic")).first()[0]
    candidates_df = totals_df.where(
        (hits >= MIN_PRECISION * total) & (lower_bound > F.lit(base_rate))
    )
    ranked_df = candidates_df.orderBy(
        lower_bound.desc(), ~_is_word(feature), -F.length(feature), feature
    )
    return [row.sign for row in ranked_df.limit(max_entries).collect()]


def _compute_minhash(text: str) -> int:
    """Return the minimum hash over word trigrams, which near-duplicates usually share."""
    words = text.split() or [""]
    return min(crc32(" ".join(words[i : i + 3]).encode()) for i in range(len(words)))


def _extract_ranked_features(texts: pa.Array, ranks: Mapping[str, int]) -> list[list]:
    """Return each text's candidate features in rank order, along with its MinHash."""
    strings = texts.to_pylist()
    matches = (filter(ranks.__contains__, _extract_features(text)) for text in strings)
    return [
        [sorted(features, key=ranks.get) for features in matches],
        list(map(_compute_minhash, strings)),
    ]


def _to_lexicon_entry(feature: str) -> str:
    return feature.removesuffix(_RECURRENCE_SUFFIX)


def _learn_insults(train_df: DataFrame, lexicon: Lexicon, max_entries: int) -> Lexicon:
    """Extend the lexicon with candidates that best predict toxicity or span diverse toxic texts.

    This excludes benign words that only co-occur with an insult in a heavily duplicated document.
    A feature that is only widespread is skipped if a higher-ranked one is a longer or shorter form.
    """
    reserved = {
        entry for entry, kind in lexicon.entries.items() if kind is not WordClass.INSULT
    }
    candidates = (
        feature
        for feature in _select_candidate_features(train_df, max_entries)
        if _to_lexicon_entry(feature) not in reserved
    )
    ranks = {feature: rank for rank, feature in enumerate(candidates)}
    extractor = partial(_extract_ranked_features, ranks=ranks)
    schema = "signs array<string>, source bigint"
    features_df = map_column(
        train_df.where("toxic = 1"), F.col("text"), extractor, schema, []
    )
    feature = F.col("sign")
    source_count = F.count_distinct("source")
    has_diverse_contexts = (
        F.count_distinct("best") >= MIN_COOCCURRING_TERMS
    ) & _is_word(feature)
    is_predictive = (
        F.count_if(feature == F.col("best")) >= MIN_VOTES
    ) | has_diverse_contexts
    is_widespread = (source_count >= MIN_SOURCES) & (2 * source_count >= F.count("*"))
    selected_df = (
        features_df.selectExpr(
            "source", "get(signs, 0) AS best", "explode(signs) AS sign"
        )
        .groupBy("sign")
        .agg(is_predictive.alias("is_telling"), is_widespread.alias("is_widespread"))
        .where("is_telling OR is_widespread")
    )
    learned, seen_forms = {}, set()
    for row in sorted(selected_df.collect(), key=lambda row: ranks[row.sign]):
        entry = _to_lexicon_entry(row.sign)
        forms = get_lexicon_keys(entry.removesuffix(STEM_WILDCARD))
        if row.is_telling or (
            entry not in seen_forms and learned.keys().isdisjoint(forms)
        ):
            learned[entry] = WordClass.INSULT
            seen_forms.update(forms)
    return Lexicon({**lexicon.entries, **learned})


def _calibrate(train_df: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit a logistic regression on binned evidence and density, regularised towards ``model``."""
    bin_cols = [
        F.round(F.log1p(name), 2).alias(name) for name in ("evidence", "density")
    ]
    histogram = score_toxicity(train_df, model, ["toxic"]).groupBy(*bin_cols)
    rows = histogram.agg(F.sum("toxic"), F.count("*")).collect()
    *bin_values, positives, total = np.array(sorted(rows), float).reshape(-1, 4).T
    features = np.column_stack([np.ones(len(total)), *bin_values])
    coefs = prior = np.array([model.intercept, model.slope, model.density_slope])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (positives - total * probs) + _PRIOR_STRENGTH * (
            prior - coefs
        )
        variances = total * probs * (1 - probs)
        hessian = features.T * variances @ features + _PRIOR_STRENGTH * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(np.abs(step).max(), 1)
    return ToxicityModel(model.lexicon, *coefs.tolist())


@temporary_steps()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    start: ToxicityModel = ToxicityModel(),
    max_examples: int = 200_000,
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Learn additional insults and calibrate scores from ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled ids are sampled by hash, and at most ``max_entries`` words
    and stems are learned. Labels with a null id or value are ignored, and an id with multiple
    labels is toxic if any of them is. With no labels, the ``start`` model is unchanged.
    """
    sample_df = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    train_df = materialize(labelled_df.select("toxic", sanitize_text().alias("text")))
    lexicon = _learn_insults(train_df, start.lexicon, max_entries)
    return _calibrate(train_df, replace(start, lexicon=lexicon))
