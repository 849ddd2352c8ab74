"""Split documents into overlapping segments so that identical word windows can be routed to the same shard.

A window's *anchor* is its minimizer: the lowest hash among its word n-grams. It depends only on the window's words,
and adjacent windows usually share it. A *segment* is a run of consecutive windows that share one anchor occurrence.
Two occurrences of the same window fall in different segments with the same anchor, so a segment with a unique anchor
cannot contain a repeated window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from monthcast.llm.keys import text_hash
from monthcast.llm.ragged import lengths_to_offsets, lengths_to_parent_indices, places
from monthcast.llm.words import to_utf8_bytes
from monthcast.llm.workers import map_batches
from monthcast.sources.small import create_small_df
from monthcast.storage import materialize

_SCHEMA = "doc_id long, text_hash long, start int, length int, anchor long, digest long, stands_for long"
# Any odd number works as the base of a polynomial hash modulo 2**64. This is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
# Caps the broadcast at 8 MB. Less skewed anchors beyond this limit are not split, which does not affect the result.
_MAX_HOT_ANCHORS = 1_000_000


def shared_segments(documents: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return the segments with a non-unique anchor: document key, start, length, ``anchor`` and content ``digest``.

    A hot anchor with more than ``crowd`` distinct segments, such as one in boilerplate text, would skew its shard. Each
    of its windows is emitted as a separate segment instead, with the window's hash as the anchor.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", text_hash(), "text")
    segments = _find_shared_segments(
        map_batches(texts, lambda batch: _Windows.of(batch, window).segments(), _SCHEMA)
    )

    distinct_counts = segments.groupBy("anchor").agg(
        F.count_distinct("digest").alias("variety")
    )
    hot_counts = (
        distinct_counts.filter(F.col("variety") > crowd)
        .orderBy(F.desc("variety"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    hot_anchors = np.sort(hot_counts.select("anchor").toArrow()["anchor"].to_numpy())
    if not len(hot_anchors):
        return segments
    hot_anchors_bc = spark.sparkContext.broadcast(hot_anchors)
    window_segments = _find_shared_segments(
        map_batches(
            texts,
            lambda batch: _Windows.of(batch, window).singles(hot_anchors_bc.value),
            _SCHEMA,
        )
    )
    hot_anchors_df = F.broadcast(
        create_small_df(spark, "anchor long", zip(hot_anchors.tolist()))
    )
    return segments.join(hot_anchors_df, "anchor", "left_anti").unionByName(
        window_segments
    )


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Keep segments with a non-unique anchor. Only each batch's first row per anchor is shuffled, to limit skew."""
    materialized = materialize(segments, "segments")
    first_rows = materialized.filter(F.col("stands_for") > 0)
    other_rows = materialized.filter(F.col("stands_for") == 0)
    counted = first_rows.withColumn(
        "stands_for", F.sum("stands_for").over(Window.partitionBy("anchor"))
    )
    shared = counted.filter(F.col("stands_for") > 1).unionByName(other_rows)
    return materialize(shared.drop("stands_for"), "shared-segments")


class _RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any range of words in constant time."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(words), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)

    def all(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return (sums * self._inverse_powers[: len(sums)]).view(np.int64)


@dataclass(frozen=True)
class _Windows:
    """A batch's sliding windows, grouped into runs that share an anchor. Word indices are relative to the batch."""

    batch: pa.RecordBatch
    size: int
    hashes: _RollingHash
    first_words: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, size: int) -> "_Windows":
        words = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in to_utf8_bytes(batch["text"])
        ]
        doc_offsets = lengths_to_offsets([len(doc_words) for doc_words in words])
        hashes = _RollingHash(np.concatenate(words))
        ngram_size = -(-size // 4)
        ngram_hashes = hashes.all(ngram_size)

        # Pack each n-gram's position into the low bits so the sliding minimum also gives the argmin, leftmost on ties.
        minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes))
        width = 1
        num_ngrams = size - ngram_size + 1
        while step := min(width, num_ngrams - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step

        windows_per_doc = np.maximum(np.diff(doc_offsets) - size + 1, 0)
        window_starts = np.repeat(doc_offsets[:-1], windows_per_doc) + places(
            windows_per_doc
        )
        anchor_pos = minima[window_starts] & 0xFFFFFFFF
        run_starts = np.flatnonzero(np.diff(anchor_pos, prepend=-1))
        counts = np.diff(run_starts, append=len(window_starts))
        return cls(
            batch,
            size,
            hashes,
            doc_offsets,
            window_starts[run_starts],
            counts,
            ngram_hashes[anchor_pos[run_starts]],
        )

    def segments(self) -> list:
        return self._rows(self.starts, self.counts + self.size - 1, self.anchors)

    def singles(self, sorted_anchors: np.ndarray) -> list:
        """Return one segment per window of the given anchors, using the window's hash as its new anchor."""
        is_hot = (
            sorted_anchors.take(
                np.searchsorted(sorted_anchors, self.anchors), mode="clip"
            )
            == self.anchors
        )
        counts = np.where(is_hot, self.counts, 0)
        starts = self.starts[lengths_to_parent_indices(counts)] + places(counts)
        return self._rows(
            starts, np.full(len(starts), self.size), self.hashes.at(starts, self.size)
        )

    def _rows(
        self, starts: np.ndarray, lengths: np.ndarray, anchors: np.ndarray
    ) -> list:
        doc_index = np.searchsorted(self.first_words, starts, side="right") - 1
        keys = (self.batch[name].take(doc_index) for name in ("doc_id", "text_hash"))
        _, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        weights = np.zeros(len(anchors), np.int64)
        weights[first_indices] = counts
        return [
            *keys,
            starts - self.first_words[doc_index],
            lengths,
            anchors,
            self.hashes.at(starts, lengths),
            weights,
        ]
