"""Learn a toxicity lexicon, including term weights and exception phrases, from labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.folding import fold
from monthcast.llm.ragged import lengths_to_parent_indices, unpack_lists
from monthcast.llm.toxicity import Lexicon, TermMatcher, length_norm, logistic
from monthcast.llm.workers import make_arrow_udf, map_batches
from monthcast.storage import materialize

# Minimum toxic document frequency and minimum toxic-to-clean likelihood ratio for a candidate term.
_LEAST_TEXTS, _LEAST_RATIO = 3, 8
# An exception phrase must occur in at least this many clean documents and in no toxic ones.
_MIN_EXCEPTION_DOCS = 5
# L1 and L2 regularisation strengths. L1 drops redundant terms whose documents are explained by other terms.
_SPARSITY, _SHRINKAGE = 0.02, 0.003
_FIT_STEPS = 150


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 100_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Fit a lexicon on a pseudo-random sample of at most ``sample_rows`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored, conflicting labels resolve to 1, and
    examples are deduplicated by normalised text and label. The ``max_terms`` words most indicative of toxicity become
    candidates, and up to ``max_terms`` phrases containing them become exceptions. A sparse logistic regression then
    fits the candidates' weights. If there are no toxic labels, the lexicon classifies nothing as toxic.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    folded_col = make_arrow_udf(documents.sparkSession, _fold_texts, "string")(
        "text"
    ).alias("folded")
    labelled_docs = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled_docs.select(folded_col, "toxic").distinct(), "labelled"
    )

    terms = _select_candidate_terms(examples, max_terms)
    exceptions = _select_exception_phrases(examples, terms, max_terms)
    features = map_batches(
        examples,
        lambda batch: _features(batch, TermMatcher(terms, exceptions)),
        "toxic boolean, terms array<int>, values array<float>",
    )
    *weights, bias = _fit_logistic_regression(features.toArrow(), len(terms)).tolist()
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights, strict=True) if weight},
        exceptions,
        bias,
    )


def _fold_texts(texts: pa.Array) -> pa.Array:
    return pa.array(map(fold, texts.to_pylist()), pa.string())


def _count_by_label(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )


def _select_candidate_terms(examples: DataFrame, limit: int) -> list[str]:
    label_counts = dict(examples.groupBy("toxic").count().collect())
    word_col = F.explode(F.array_distinct(F.split("folded", " "))).alias("word")
    word_counts = _count_by_label(examples.select(word_col, "toxic"), "word")
    ratio = (
        F.col("toxic")
        / (F.col("clean") + 0.25)
        * (label_counts.get(False, 0) / label_counts.get(True, 1))
    )
    candidates = word_counts.filter(
        (F.col("word") != "")
        & (F.col("toxic") >= _LEAST_TEXTS)
        & (ratio >= _LEAST_RATIO)
    )
    return [
        row.word
        for row in candidates.orderBy(F.desc(F.col("toxic") * F.log(ratio)), "word")
        .limit(limit)
        .collect()
    ]


def _select_exception_phrases(
    examples: DataFrame, terms: list[str], limit: int
) -> list[str]:
    def extract_phrases(batch: pa.RecordBatch) -> list:
        matcher = TermMatcher(terms, ())
        phrases = [
            _extract_hit_bigrams(folded, matcher)
            for folded in batch["folded"].to_pylist()
        ]
        return [batch["toxic"], pa.array(phrases, pa.list_(pa.string()))]

    doc_phrases = map_batches(
        examples, extract_phrases, "toxic boolean, phrases array<string>"
    )
    phrase_counts = _count_by_label(
        doc_phrases.select(F.explode("phrases").alias("phrase"), "toxic"), "phrase"
    )
    clean_phrases = phrase_counts.filter(
        (F.col("toxic") == 0) & (F.col("clean") >= _MIN_EXCEPTION_DOCS)
    )
    return [
        row.phrase
        for row in clean_phrases.orderBy(F.desc("clean"), "phrase")
        .limit(limit)
        .collect()
    ]


def _extract_hit_bigrams(folded: str, matcher: TermMatcher) -> list[str]:
    """Return the distinct bigrams formed by each matched term and its preceding or following word."""
    bigrams, padded = set(), f"{folded} "
    for start, end, _ in matcher.find(folded):
        if start:
            bigrams.add(folded[folded.rfind(" ", 0, start - 1) + 1 : end])
        if end < len(folded):
            bigrams.add(folded[start : padded.index(" ", end + 1)])
    return list(bigrams)


def _features(batch: pa.RecordBatch, matcher: TermMatcher) -> list:
    terms, values = [], []
    for folded in batch["folded"].to_pylist():
        term_ids, counts = np.unique(
            np.array([hit.term for hit in matcher.find(folded)], np.int32),
            return_counts=True,
        )
        terms.append(term_ids)
        values.append((counts / length_norm(folded)).astype(np.float32))
    return [batch["toxic"], terms, values]


def _fit_logistic_regression(features: pa.Table, term_count: int) -> np.ndarray:
    """Fit an elastic-net logistic regression with Rprop and return the non-negative weights followed by the bias."""
    labels = features["toxic"].to_numpy()
    term_ids, offsets = unpack_lists(features["terms"].combine_chunks())
    values, _ = unpack_lists(features["values"].combine_chunks())
    row_indices = lengths_to_parent_indices(np.diff(offsets))

    params = np.zeros(term_count + 1)
    direction = np.zeros(term_count + 1)
    step_sizes = np.full(term_count + 1, 0.1)
    for _ in range(_FIT_STEPS):
        weights, bias = params[:-1], params[-1]
        errors = (
            logistic(
                bias + np.bincount(row_indices, weights[term_ids] * values, len(labels))
            )
            - labels
        )
        gradients = (
            np.bincount(term_ids, errors[row_indices] * values, term_count)
            + _SPARSITY
            + _SHRINKAGE * weights
        )
        # Count an empty text as one extra clean example, so the bias stays low even without training examples.
        signs = np.sign(
            np.append(
                np.where((weights > 0) | (gradients < 0), gradients, 0),
                errors.sum() + logistic(bias),
            )
        )
        sign_agreement = signs * direction
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1e-6,
            0.5,
        )
        direction = np.where(sign_agreement < 0, 0, signs)
        params = params - step_sizes * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params
