"""Text scoring with a hidden Markov language model trained on the full corpus with Baum-Welch.

Tokens are ASCII-lowercased words plus one end token per text. The HMM emits the most frequent tokens directly and maps
all others to a single *rare* symbol, whose probability is divided among them in proportion to their smoothed counts.
The model therefore covers the same tokens as the unigram *base* model, which makes the two scores comparable.

The full token counts stay in a DataFrame. Only a bounded vocabulary of top tokens is broadcast, and out-of-vocabulary
(OOV) tokens are resolved with a join. A token that was rare in training may still be frequent in the scored texts, so
OOV tokens that are frequent within a batch use a salted join to avoid skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.hmm import HiddenMarkovModel
from monthcast.llm.keys import join_salted, with_salt
from monthcast.llm.ragged import (
    list_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_bytes,
    pack_lists,
    places,
    unpack_bytes,
)
from monthcast.llm.workers import make_arrow_udf, map_batches, map_partitions
from monthcast.storage import materialize

# End-of-text token. It cannot collide with a word because words are lowercased.
END = "END"
SMOOTHING = 0.5

_SYMBOL_DTYPE = np.dtype("<u2")
_SEQUENCES_PER_BATCH = 1024
_INITIAL_SELF_TRANSITION_PROB = 0.9
# OOV tokens that occur more often than this in a batch use the salted join instead of the plain join.
_DENSE_OOV_THRESHOLD = 8


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens`` and their ``counts``, with the ``total`` and ``distinct`` training token counts.

    The first ``emitted`` tokens have their own HMM symbols, and symbol id ``emitted`` is the rare symbol.
    """

    tokens: pa.Array
    counts: np.ndarray
    emitted: int
    total: int
    distinct: int

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in the vocabulary, or the vocabulary size for OOV tokens."""
        return pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray]:
        """Return log10 P(token) in the base model and log10 P(token | symbol), by rank. OOV tokens count as unseen."""
        weights = np.append(self.counts, 0) + SMOOTHING
        total_weight = self.total + SMOOTHING * (self.distinct + 1)
        conditional_log_probs = np.log10(
            weights / (total_weight - weights[: self.emitted].sum())
        )
        conditional_log_probs[: self.emitted] = 0
        return np.log10(weights / total_weight), conditional_log_probs


@dataclass(frozen=True)
class LanguageModel:
    token_counts: DataFrame
    vocabulary: Broadcast
    hmm: Broadcast

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        *,
        states: int = 8,
        iterations: int = 3,
        emitted_tokens: int = 20_000,
        listed_tokens: int = 250_000,
        run_tokens: int = 256,
    ) -> "LanguageModel":
        """Train the model on all tokens in ``documents``.

        At most ``listed_tokens`` tokens are broadcast, and the top ``emitted_tokens`` of them (fewer than 65,536) get
        their own symbols. Each text is split into consecutive sequences of ``run_tokens`` tokens to bound the memory
        of the backward pass. Each iteration aggregates the expected counts within partitions and then across them.
        """
        if emitted_tokens > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("Too many emitted tokens")
        sc = documents.sparkSession.sparkContext
        texts = documents.select("text")
        counts = map_batches(texts, _count_tokens, "token string, count long")
        counts = materialize(
            counts.groupBy("token").agg(F.sum("count").alias("count")), "token-counts"
        )
        total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
        top_tokens = _get_top_tokens(counts, listed_tokens)
        emitted_count = min(emitted_tokens, len(top_tokens))
        vocabulary = sc.broadcast(
            Vocabulary(
                top_tokens["token"].combine_chunks(),
                top_tokens["count"].to_numpy(),
                emitted_count,
                total or 0,
                distinct,
            )
        )

        sequences = map_batches(
            texts,
            lambda batch: [
                _encode_sequences(batch["text"], vocabulary.value, run_tokens)
            ],
            "symbols binary",
        )
        sequences = materialize(sequences, "symbols")
        hmm = _estimate(
            sequences,
            partial(_initial_counts, states=states, symbol_count=emitted_count + 1),
            states,
            emitted_count + 1,
        )
        for _ in range(iterations):
            hmm = _estimate(sequences, hmm.expected_counts, states, emitted_count + 1)
        return cls(counts, vocabulary, sc.broadcast(hmm))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and log10 probabilities ``base_score`` and ``score`` per row.

        Both scores cover the full text without truncation. A null or empty text consists of only the end token, and
        other input columns are ignored. If the training corpus was empty, every token is unknown and both scores are 0.
        """
        vocabulary, hmm = self.vocabulary, self.hmm
        score_udf = make_arrow_udf(
            documents.sparkSession,
            lambda texts: _score_in_vocabulary(texts, vocabulary.value, hmm.value),
            "struct<n_tokens: long, n_known: long, base_score: double, score: double,"
            " sparse: array<string>, crowded: array<string>>",
        )
        scored = documents.select("doc_id", score_udf("text").alias("scores")).select(
            "doc_id", "scores.*"
        )
        scored = materialize(
            scored.withColumn("row", F.monotonically_increasing_id()), "listed-scores"
        )

        sparse_oov, dense_oov = (
            scored.select("row", F.explode(name).alias("token"))
            for name in ("sparse", "crowded")
        )
        oov_corrections = (
            sparse_oov.join(self.token_counts, "token")
            .unionByName(
                join_salted(with_salt(dense_oov, "row"), self.token_counts, ["token"])
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain"),
            )
        )
        joined = scored.join(oov_corrections, "row", "left").fillna(
            0, ["found", "gain"]
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("found")).alias("n_known"),
            *(
                (F.col(name) + F.col("gain")).alias(name)
                for name in ("base_score", "score")
            ),
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), END, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))
    return token_lists.flatten(), list_offsets(token_lists)


def _count_tokens(batch: pa.RecordBatch) -> list:
    return _tokenize(batch["text"])[0].value_counts().flatten()


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` tokens by descending count, breaking ties lexicographically.

    A plain top-k would send ``limit`` rows from every partition to a single task. To avoid this, tokens are first
    filtered by the minimum qualifying count, which is derived from a histogram of the counts.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    cutoff_index = int(
        np.searchsorted(np.cumsum(histogram["tokens"].to_numpy()), limit)
    )
    min_count = (
        histogram["count"][cutoff_index].as_py() if cutoff_index < len(histogram) else 0
    )
    return (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _encode_sequences(
    texts: pa.Array, vocabulary: Vocabulary, max_length: int
) -> pa.Array:
    tokens, offsets = _tokenize(texts)
    symbols = pc.index_in(tokens, vocabulary.tokens[: vocabulary.emitted]).fill_null(
        vocabulary.emitted
    )
    sequence_offsets = np.append(
        np.flatnonzero(places(np.diff(offsets)) % max_length == 0), len(tokens)
    )
    return pack_bytes(
        symbols.to_numpy().astype(_SYMBOL_DTYPE),
        _SYMBOL_DTYPE.itemsize * sequence_offsets,
        pa.binary(),
    )


def _estimate(
    sequences: DataFrame,
    count_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    states: int,
    symbol_count: int,
) -> HiddenMarkovModel:
    """Sum the counts from ``count_fn`` over all sequences in one pass and fit an HMM to the totals."""
    state_cols = [f"state_{state}" for state in range(states)]
    shape = (states, 1 + states + symbol_count)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _SEQUENCES_PER_BATCH):
                data, offsets = unpack_bytes(
                    batch["symbols"].slice(start, _SEQUENCES_PER_BATCH)
                )
                totals += count_fn(
                    data.view(_SYMBOL_DTYPE), offsets // _SYMBOL_DTYPE.itemsize
                )
        events = np.flatnonzero(totals.any(axis=0))
        yield [events, *totals[:, events]]

    partial_counts = map_partitions(
        sequences,
        count_partition,
        ", ".join(["event int", *(f"{name} double" for name in state_cols)]),
    )
    sums = (
        partial_counts.groupBy("event")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[:, sums["event"].to_numpy()] = [sums[name].to_numpy() for name in state_cols]
    return HiddenMarkovModel.from_counts(counts)


def _initial_counts(
    symbols: np.ndarray, offsets: np.ndarray, states: int, symbol_count: int
) -> np.ndarray:
    """Compute initial counts by assigning each sequence to a single state based on its most frequent token.

    That token correlates with the text's language and genre, so the states start well separated and training needs
    few iterations.
    """
    lengths = np.diff(offsets)
    mode_keys = np.zeros(len(lengths), np.int64)
    is_frequent = symbols < symbol_count - 1
    pairs, pair_counts = np.unique(
        (lengths_to_parent_indices(lengths) * symbol_count + symbols)[is_frequent],
        return_counts=True,
    )
    np.maximum.at(
        mode_keys,
        pairs // symbol_count,
        pair_counts * symbol_count + pairs % symbol_count,
    )
    assigned_states = mode_keys % symbol_count % states

    emission_counts = np.bincount(
        np.repeat(assigned_states, lengths) * symbol_count + symbols,
        minlength=states * symbol_count,
    )
    transition_counts = len(symbols) * (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    return np.column_stack(
        [
            np.bincount(assigned_states, minlength=states),
            transition_counts,
            emission_counts.reshape(states, -1),
        ]
    )


def _score_in_vocabulary(
    texts: pa.Array, vocabulary: Vocabulary, hmm: HiddenMarkovModel
) -> pa.StructArray:
    """Score each text with OOV tokens treated as unseen, and return those tokens split by in-batch frequency."""
    tokens, offsets = _tokenize(texts)
    ranks = vocabulary.ranks(tokens)
    is_oov = ranks == len(vocabulary.tokens)
    oov_tokens = tokens.filter(is_oov)
    oov_offsets = lengths_to_offsets(is_oov)[offsets]
    oov_ids = oov_tokens.dictionary_encode().indices.to_numpy()
    is_dense = np.bincount(oov_ids)[oov_ids] > _DENSE_OOV_THRESHOLD
    base_scores, conditional_scores = (
        np.add.reduceat(log_probs[ranks], offsets[:-1])
        for log_probs in vocabulary.log_probabilities()
    )
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - oov_offsets),
        "base_score": base_scores,
        "score": hmm.log10_likelihoods(np.minimum(ranks, vocabulary.emitted), offsets)
        + conditional_scores,
        "sparse": pack_lists(
            oov_tokens.filter(~is_dense), lengths_to_offsets(~is_dense)[oov_offsets]
        ),
        "crowded": pack_lists(
            oov_tokens.filter(is_dense), lengths_to_offsets(is_dense)[oov_offsets]
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
