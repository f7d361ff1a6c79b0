"""Scores text toxicity with a learned lexicon, accounting for misspellings and quotations.

The lexicon is learned from labelled examples. Each distinct word in an example counts towards the
frequency of that word and its stems, which pools evidence across rare variants of an insult. Terms
are selected if they occur in toxic texts far more often than expected by chance. A text's abuse
score is the sum of its match weights, each discounted for edits and for quoted or reported speech.
Logistic regression on the abuse score and text length converts it to a probability.
"""

import math
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    desc,
    exp,
    expr,
    xxhash64,
)

from twinframe.llm.abuse import TermMatch, TermMatcher, tokenize
from twinframe.llm.columns import with_struct_fields
from twinframe.llm.levenshtein import SUFFIX_WILDCARD
from twinframe.llm.tasks import Batches, map_batches, map_texts, text_slices
from twinframe.storage import save_step

_STEM_LENGTHS = range(3, 11)

# Per-text cap on a stem's frequency, so that a single list of related words cannot dominate.
_MAX_TERM_FREQUENCY = 3

# A stem is redundant if one longer term accounts for this fraction of its frequency in toxic texts.
_EXPLAINED_SHARE = 0.9

# Term selection thresholds: log-likelihood ratio against the base rate, and precision.
_MIN_EVIDENCE = 7.0
_MIN_PRECISION = 0.6

# In a large vocabulary some terms pass by chance, so full weight requires additional evidence.
_EVIDENCE_SCALE = 8.0

# Prior coefficients for `_compute_features`, and the strength of regularization towards them.
_PRIOR_COEFFICIENTS = (-2.0, 6.0, -0.8)
_PRIOR_STRENGTH = 0.5

_TERM_COUNTS_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "toxic": pa.int32(),
        "n_texts": pa.int64(),
        "votes": pa.int64(),
    }
)
_HIT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "term": pa.string(),
        "edits": pa.int32(),
        "context": pa.string(),
        "weight": pa.float64(),
    }
)
_SCORE_TYPE = pa.struct({"toxicity": pa.float64(), "toxic_terms": pa.list_(_HIT_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lowercase terms with weights from 0 to 1; a trailing `~` marks a stem.

    It can be fitted or written by hand. `ordinary` is an allowlist of harmless words that resemble
    terms, and `curve` holds the logistic regression coefficients.
    """

    weights: Mapping[str, float]
    ordinary: frozenset[str] = frozenset()
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the matched `toxic_terms` with spans and contexts.

    Reads only `text`, without truncation or a shuffle. Text with no match outside quotations,
    including null or empty text, scores below 0.5. Identical texts get identical scores.
    """

    def make_scorer() -> Callable[[str], tuple]:
        matcher = TermMatcher(model.weights, model.ordinary)

        def score(text: str) -> tuple[float, list[TermMatch]]:
            n_words, hits = matcher.find(text, model.weights)
            probability = float(
                _sigmoid(np.dot(model.curve, _compute_features(n_words, hits)))
            )
            if all(hit.context == "quoted" for hit in hits):
                probability /= 2 + probability
            return probability, hits

        return score

    return with_struct_fields(docs, map_texts(make_scorer, _SCORE_TYPE))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    max_allowlist_size: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_examples` documents are sampled by id hash. The lexicon holds up to `max_terms`
    terms with the strongest evidence, and up to `max_allowlist_size` similar words from non-toxic
    texts are allowlisted. Null labels are ignored, and conflicting labels resolve to toxic. Unless
    both classes are present, the lexicon is empty and no text is classified as toxic.
    """
    examples = save_step(_sample_training_examples(docs, labels, max_examples))
    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel({})
    counts = save_step(
        map_batches(examples, _count_terms, _TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(
            expr("sum(n_texts) AS n_texts"),
            expr("sum(toxic * n_texts) AS n_toxic"),
            expr("sum(toxic * votes) AS pro"),
            expr("sum((1 - toxic) * votes) AS contra"),
        )
        .filter("n_texts > 1")
    )
    weights = _select_toxic_terms(counts, base_rate, max_terms)
    model = ToxicityModel(
        weights, _build_allowlist(counts, weights, max_allowlist_size)
    )
    features = map_texts(partial(_make_featurizer, model), pa.list_(pa.float64()))
    rows = sorted(examples.select("toxic", features).collect())
    return replace(model, curve=_fit_logistic_regression(*map(np.array, zip(*rows))))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts, dropping duplicates and most near-duplicates to avoid skewing term counts."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first so that the task applying the limit does not receive every label.
    fraction = (
        2
        * max_examples
        / (valid_labels.agg(approx_count_distinct("doc_id")).first()[0] or 1)
    )
    sampled_labels = (
        valid_labels.filter(sample_key <= fraction)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", map_texts(lambda: _min_shingle_hash, pa.int64()))
        .groupBy("toxic", "family")
        .agg(F.min("text").alias("text"))
        .select("toxic", "text")
    )


def _min_shingle_hash(text: str) -> int:
    words = text.encode().split()
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(5))))
    return min(map(zlib.crc32, shingles), default=zlib.crc32(text.encode()))


def _capped_term_frequencies(text: str) -> Counter[str]:
    words = set(tokenize(text))
    term_freqs = Counter(chain(words, *map(_candidate_stems, words)))
    return Counter(
        {term: min(n, _MAX_TERM_FREQUENCY) for term, n in term_freqs.items()}
    )


def _candidate_stems(word: str) -> list[str]:
    """Return the proper prefixes of `word` with lengths in `_STEM_LENGTHS`, as wildcard stems."""
    return [
        word[:length] + SUFFIX_WILDCARD
        for length in _STEM_LENGTHS
        if length < len(word)
    ]


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        for label in (0, 1):
            for texts in text_slices(
                batch["text"].filter(batch["toxic"].to_numpy() == label)
            ):
                doc_freqs, term_freqs = Counter(), Counter()
                for text_counts in map(_capped_term_frequencies, texts):
                    doc_freqs.update(text_counts.keys())
                    term_freqs.update(text_counts.elements())
                terms = list(doc_freqs)
                counts = (
                    [counter[term] for term in terms]
                    for counter in (doc_freqs, term_freqs)
                )
                yield pa.record_batch(
                    [terms, [label] * len(terms), *counts], schema=_TERM_COUNTS_SCHEMA
                )


def _select_toxic_terms(
    counts: DataFrame, base_rate: float, limit: int
) -> dict[str, float]:
    """Select terms that predict toxicity, weighted by precision with shrinkage for rare terms.

    Stems explained by a single longer term are dropped, or "pathetic" would make "path" toxic.
    """
    precision = "(pro / (pro + contra))"
    evidence = expr(f"""pro * ln({precision} / {base_rate}D)
            + coalesce(contra * ln((1 - {precision}) / {1 - base_rate}D), 0)""")
    precision_threshold = base_rate + _MIN_PRECISION * (1 - base_rate)
    candidates = counts.filter(f"n_toxic > 1 AND {precision} >= {precision_threshold}D")
    ranked = candidates.filter(evidence >= _MIN_EVIDENCE).orderBy(
        evidence.desc(), "term"
    )
    shrinkage = 1 - exp((_MIN_EVIDENCE - 1 - evidence) / _EVIDENCE_SCALE)
    top_terms = (
        ranked.limit(limit).select("term", "pro", shrinkage * expr(precision)).collect()
    )
    max_longer_term_freq = Counter()
    for term, toxic_freq, _ in top_terms:
        for stem in _candidate_stems(term.removesuffix(SUFFIX_WILDCARD)):
            max_longer_term_freq[stem] = max(max_longer_term_freq[stem], toxic_freq)
    return {
        term: weight
        for term, toxic_freq, weight in top_terms
        if max_longer_term_freq[term] < _EXPLAINED_SHARE * toxic_freq
    }


def _build_allowlist(
    counts: DataFrame, terms: Collection[str], limit: int
) -> frozenset[str]:
    """Return the most frequent non-toxic words that match `terms` as variants or misspellings."""

    def make_predicate() -> Callable[[str], bool]:
        matcher = TermMatcher(terms)
        return lambda word: bool(matcher.matches(word))

    non_toxic_words = counts.filter(~counts.term.endswith(SUFFIX_WILDCARD)).filter(
        "2 * n_toxic < n_texts"
    )
    false_positives = non_toxic_words.withColumnRenamed("term", "text").filter(
        map_texts(make_predicate, pa.bool_())
    )
    most_frequent = false_positives.orderBy(desc("n_texts"), "text").limit(limit)
    return frozenset(row.text for row in most_frequent.collect())


def _make_featurizer(model: ToxicityModel) -> Callable[[str], list[float]]:
    matcher = TermMatcher(model.weights, model.ordinary)
    return lambda text: _compute_features(*matcher.find(text, model.weights))


def _compute_features(n_words: int, hits: list[TermMatch]) -> list[float]:
    return [1.0, math.log1p(sum(hit.weight for hit in hits)), math.log1p(n_words)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    labels: np.ndarray, features: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards the prior coefficients.

    Updates use a fixed upper bound on the Hessian (Böhning and Lindsay, 1988), so they converge
    even when the classes are perfectly separable.
    """
    coefficients = prior = np.array(_PRIOR_COEFFICIENTS)
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    while True:
        errors = _sigmoid(features @ coefficients) - labels
        step = inv_hessian_bound @ (
            features.T @ errors + _PRIOR_STRENGTH * (coefficients - prior)
        )
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-6:
            return tuple(coefficients.tolist())
