"""Language identification with support for multilingual documents.

Each language is a distribution over hashed character n-grams. A document is split into short
segments and modelled as a mixture in which each segment comes from one language.
Expectation-maximisation (EM) estimates the mixture weights. A language is added only if it improves
the log-likelihood by more than a penalty, so that an isolated name or loanword does not make a
document multilingual.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from sys import maxunicode
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipgauge.llm.arrays import lengths_to_offsets
from shipgauge.llm.columns import sanitize_text
from shipgauge.llm.tasks import map_column, map_partitions
from shipgauge.operators.frames import column_named

UNDETERMINED = "und"
ORDERS = (1, 3, 5)
BUCKET_BITS = 16
SEGMENT_LENGTH = 24

_BUCKETS = len(ORDERS) << BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_UNSEEN_MASS = 0.01
# Lower bound on a segment's likelihood relative to its best language, as segments may be noise.
_LIKELIHOOD_FLOOR = 1e-6
_EM_STEPS = 8
_BLANK, _MARK, _LETTER = range(3)


@cache
def _build_char_class_table() -> np.ndarray:
    class_map = {"L": _LETTER, "M": _MARK}
    char_classes = (
        class_map.get(category(chr(cp))[0], _BLANK) for cp in range(maxunicode + 1)
    )
    return np.fromiter(char_classes, np.uint8)


def _hash_ngrams(texts: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets of all n-grams for each order, and the n-gram count of each text.

    Characters between words collapse to a single separator. Text without letters has no n-grams.
    """
    pad_length = max(ORDERS) - 1
    padded = [f"{' ' * pad_length}{text.lower()} " for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    starts = offsets[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table().take(code_points)
    in_word = char_classes != _BLANK
    has_letter = np.maximum.reduceat(char_classes, starts) == _LETTER
    ends_ngram = (in_word | np.roll(in_word, 1)) & has_letter.repeat(np.diff(offsets))
    # Keep the leading padding as context so that n-grams never cross into the previous text.
    keep_mask = ends_ngram.copy()
    keep_mask[starts[:, None] + np.arange(pad_length)] = True
    symbols = (code_points * in_word)[keep_mask]
    is_end = ends_ngram[keep_mask]

    buckets, hashes = [], np.ones_like(symbols)
    for order in range(1, max(ORDERS) + 1):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + symbols) * _HASH_MULTIPLIER
        if order in ORDERS:
            bucket_offset = len(buckets) << BUCKET_BITS
            buckets.append(
                (hashes[is_end] >> 32 - BUCKET_BITS | bucket_offset).astype(np.intp)
            )
    return buckets, np.add.reduceat(ends_ngram, starts, dtype=np.int64)


class _Mixtures:
    """Mixture models for a batch of documents, from a (language, segment) log-likelihood matrix."""

    def __init__(self, log_likelihoods: np.ndarray, n_segments: np.ndarray) -> None:
        relative_likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        self._likelihoods = np.maximum(relative_likelihoods, _LIKELIHOOD_FLOOR).astype(
            np.float64
        )
        self._n_segments = n_segments
        self._starts = lengths_to_offsets(n_segments)[:-1]

    def _per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts, axis=-1)

    def _joint(self, weights: np.ndarray) -> np.ndarray:
        return self._likelihoods * weights.repeat(self._n_segments, axis=1)

    def estimate(self, is_allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the allowed languages; return each document's weights and log-likelihood."""
        weights = is_allowed / is_allowed.sum(axis=0)
        for _ in range(_EM_STEPS if weights.max() < 1 else 0):
            joint = self._joint(weights)
            weights = self._per_document(joint / joint.sum(axis=0)) / self._n_segments
        return weights, self._per_document(np.log(self._joint(weights).sum(axis=0)))

    def select(self, max_languages: int, penalties: np.ndarray) -> np.ndarray:
        """Return each document's top-k language weights, choosing k by penalised log-likelihood."""
        all_allowed = np.ones((len(self._likelihoods), len(self._starts)), bool)
        ranks = (
            (-self.estimate(all_allowed)[0])
            .argsort(axis=0, kind="stable")
            .argsort(axis=0)
        )
        best_weights, best_fit = self.estimate(ranks < 1)
        for k in range(2, min(max_languages, len(ranks)) + 1):
            weights, log_likelihood = self.estimate(ranks < k)
            fit = log_likelihood - (k - 1) * penalties
            best_weights = np.where(fit > best_fit, weights, best_weights)
            best_fit = np.maximum(fit, best_fit)
        return best_weights

    def certainty(self, weights: np.ndarray) -> np.ndarray:
        """Return the primary language's posterior probability given the text attributed to it."""
        primary = weights.argmax(axis=0)
        joint = self._joint(weights)
        responsibilities = joint[
            primary.repeat(self._n_segments), np.arange(joint.shape[1])
        ] / joint.sum(axis=0)
        log_likelihoods = self._per_document(
            np.log(self._likelihoods) * responsibilities
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        return odds[primary, np.arange(len(primary))] / odds.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram buckets, with one row per entry in ``languages``."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def _mixtures(self, buckets: list[np.ndarray], lengths: np.ndarray) -> _Mixtures:
        n_segments = -(-lengths // SEGMENT_LENGTH)
        doc_idx = np.arange(len(lengths)).repeat(n_segments)
        segment_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_segments)[doc_idx]
        starts = (
            lengths_to_offsets(lengths)[doc_idx]
            + segment_idx * lengths[doc_idx] // n_segments[doc_idx]
        )
        ngram_log_probs = (
            sum(map(row.take, buckets)) for row in self.log_probabilities
        )
        segment_log_probs = [
            np.add.reduceat(values, starts) for values in ngram_log_probs
        ]
        # All n-gram orders cover the same characters, so average them instead of summing.
        return _Mixtures(np.array(segment_log_probs) / len(ORDERS), n_segments)

    def identify(
        self, texts: Sequence[str], max_languages: int, penalty: float
    ) -> list[tuple[str, float, dict[str, float]]]:
        """Return each text's primary language, its score, and the weights of all its languages."""
        results = [(UNDETERMINED, 0.0, {})] * len(texts)
        buckets, lengths = _hash_ngrams(texts)
        nonempty_rows = np.flatnonzero(lengths)
        if not (self.languages and nonempty_rows.size):
            return results
        mixtures = self._mixtures(buckets, lengths[nonempty_rows])
        weights = mixtures.select(
            max_languages, penalty * np.log(lengths[nonempty_rows])
        )
        scores = np.minimum(weights.max(axis=0) * mixtures.certainty(weights), 1)
        for row, score, doc_weights in zip(
            nonempty_rows, scores.tolist(), weights.T.tolist()
        ):
            detected = {
                lang: weight
                for lang, weight in zip(self.languages, doc_weights)
                if weight
            }
            results[row] = max(detected, key=detected.get), score, detected
        return results


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            buckets, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            )
            counts[lang.as_py()] += np.bincount(
                np.concatenate(buckets), minlength=_BUCKETS
            )
    for lang, totals in counts.items():
        seen_buckets = np.flatnonzero(totals)
        yield [pa.repeat(lang, len(seen_buckets)), seen_buckets, totals[seen_buckets]]


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on the full ``text`` of all rows with a non-null ``lang``.

    Rows are not deduplicated. Languages whose texts contain no letters are omitted. The model uses
    0.8 MB per language; more than ``max_languages`` languages raises ``ValueError``.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    partial_counts = map_partitions(
        labelled, _count_ngrams, "lang string, bucket int, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    lang_idx = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts = np.zeros((len(languages), _BUCKETS))
    counts[lang_idx, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts * len(ORDERS) / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _UNSEEN_MASS) * frequencies + _UNSEEN_MASS / (1 << BUCKET_BITS)
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    max_languages: int = 3,
    penalty: float = 2.0,
) -> DataFrame:
    """Return each row's ``keep`` columns, primary language ``lang_pred``, ``score`` and ``shares``.

    Each additional language, up to ``max_languages`` in total, must improve the log-likelihood by
    ``penalty`` times the log of the text length. ``shares`` holds the mixture weights. The score is
    the primary language's weight times the probability that it is correct for the text attributed
    to it. Ties are broken alphabetically. The result is ``und`` with a score of 0 if the text is
    null or has no letters, or if the model has no languages. Predictions depend only on the text,
    so invalid IDs and duplicate rows have no effect.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *broadcast_model.value.identify(
                    texts.to_pylist(), max_languages, penalty
                )
            )
        )

    schema = "lang_pred string, score double, shares map<string, double>"
    return map_column(docs, sanitize_text(), identify_batch, schema, keep)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose primary language is known and scores at least ``min_score``.

    If ``wanted`` is non-empty, the primary language must also be in it. All columns are preserved.
    """
    packed = docs.select(
        "text", F.struct(*map(column_named, docs.columns)).alias("row")
    )
    predictions = identify_languages(packed, model, keep=["row"])
    is_allowed = F.col("lang_pred").isin(list(wanted or model.languages)) & (
        F.size("shares") > 0
    )
    return predictions.where(is_allowed & (F.col("score") >= min_score)).select("row.*")
