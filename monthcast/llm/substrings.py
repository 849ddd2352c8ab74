"""Removing passages that occur more than once, with an FM-index per shard.

Streaming every document past every shard would cost the square of the corpus. Documents are instead cut into segments
and dealt out by anchor (see ``segments``), so that all occurrences of a window meet in one shard. A shard indexes each
distinct segment once, streams them through the index for their matching statistics, and reports the intervals that
reach the window's length. These go back to every document that has the segment.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from monthcast.llm.fm_index import FMIndex
from monthcast.llm.keys import join_salted, to_keyed_rows, row_key, with_salt
from monthcast.llm.ragged import (
    list_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_lists,
    places,
    unpack_lists,
)
from monthcast.llm.segments import shared_segments
from monthcast.llm.words import to_utf8_bytes, find_word_bounds
from monthcast.llm.workers import make_arrow_udf, map_batches
from monthcast.storage import materialize

WINDOW_WORDS = 35
SHARD_WORDS = 400_000

_SEGMENT_KEYS = ["anchor", "digest"]
_REPEATS_SCHEMA = "struct<n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>, kept: string>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_repeats(
    documents: DataFrame, *, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` of word numbers, and the ``kept`` text.

    A word is removed if it lies in a run of ``window`` words that also starts anywhere else, in any row or the same
    one. All occurrences go, so repeated rows empty each other. Apart from that, ``kept`` is the text unchanged. A null
    text has no words and stays null, and other columns are ignored. ``shard_words`` sizes the indexes, and has no
    effect on the result.
    """
    return _with_repeats(
        documents.select("doc_id", "text"), window, shard_words
    ).select("row.doc_id", "repeats.*")


def remove_repeats(
    documents: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    recomputed: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """All rows and columns of ``documents``, with what ``find_repeats`` keeps as their text, even if that is nothing.

    ``recomputed`` gives the columns that follow from the text. They are made anew in the rows that changed.
    """

    def column(field: StructField) -> Column:
        given = F.col("row")[field.name]
        kept = F.col("repeats.kept")
        if field.name in (recomputed or {}):
            anew = recomputed[field.name](kept).cast(field.dataType)
            return F.when(F.col("repeats.n_removed") > 0, anew).otherwise(given)
        return kept if field.name == "text" else given

    found = _with_repeats(documents, window, shard_words)
    return found.select(
        *(column(field).alias(field.name) for field in documents.schema)
    )


def _with_repeats(documents: DataFrame, window: int, shard_words: int) -> DataFrame:
    segments = shared_segments(documents, window, crowd=shard_words // (2 * window))
    example = F.min(F.struct(row_key(), "start", "length")).alias("example")
    distinct = segments.groupBy(*_SEGMENT_KEYS).agg(
        example, F.count("*").alias("copies")
    )
    distinct = materialize(
        distinct.select(*_SEGMENT_KEYS, "copies", "example.*"), "distinct-segments"
    )
    shards = math.ceil((distinct.agg(F.sum("length")).first()[0] or 1) / shard_words)

    # Both joins hand whole rows on, so that they share one shuffle of the texts.
    rows = to_keyed_rows(documents)
    wanted = distinct.groupBy("key").agg(
        F.collect_list(F.struct(*_SEGMENT_KEYS, "copies", "start", "length")).alias(
            "cuts"
        )
    )
    contents = map_batches(
        rows.join(wanted, "key"),
        _extract_segment_texts,
        "anchor long, digest long, copies long, words string",
    )
    matches = (
        contents.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window),
            "anchor long, digest long, bounds array<long>",
        )
    )

    located = join_salted(
        with_salt(segments, "doc_id", "text_hash", "start"), matches, _SEGMENT_KEYS
    )
    in_document = F.transform("bounds", lambda bound: bound + F.col("start"))
    bounds = located.groupBy(row_key()).agg(
        F.flatten(F.collect_set(in_document)).alias("bounds")
    )
    remove = make_arrow_udf(documents.sparkSession, _remove_intervals, _REPEATS_SCHEMA)
    return rows.join(bounds, "key", "left").select(
        "row", remove("row", "bounds").alias("repeats")
    )


def _extract_segment_texts(batch: pa.RecordBatch) -> list:
    """A row for each wanted segment of the documents, with its words joined by one space."""
    cuts = batch["cuts"].flatten()
    offsets = list_offsets(batch["cuts"])
    ranges = list(
        zip(
            cuts.field("start").to_numpy().tolist(),
            cuts.field("length").to_numpy().tolist(),
            strict=True,
        )
    )
    contents = []
    for row, text in enumerate(to_utf8_bytes(batch["row"].field("text"))):
        words = text.split()
        contents += [
            b" ".join(words[start : start + size])
            for start, size in ranges[offsets[row] : offsets[row + 1]]
        ]
    return [
        *map(cuts.field, [*_SEGMENT_KEYS, "copies"]),
        pa.array(contents, pa.string()),
    ]


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """The segments that hold repeats, with the start and end of each of their longest matches, in turns."""
    lists = pc.split_pattern(shard["words"].combine_chunks(), " ")
    words = lists.flatten().dictionary_encode().indices.to_numpy()
    offsets = list_offsets(lists)
    # A segment always finds itself. That counts as a repeat only if it stands for several places.
    times = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    lengths = FMIndex(words, offsets).matching_statistics(words, offsets, times)

    longest = np.flatnonzero((lengths >= window) & (np.diff(lengths, prepend=0) >= 0))
    starts = places(np.diff(offsets))[longest]
    segments, counts = np.unique(
        lengths_to_parent_indices(np.diff(offsets))[longest], return_counts=True
    )
    bounds = pack_lists(
        np.column_stack([starts, starts + lengths[longest]]).ravel(),
        2 * lengths_to_offsets(counts),
    )
    return shard.select(_SEGMENT_KEYS).take(segments).append_column("bounds", bounds)


def _remove_intervals(rows: pa.StructArray, intervals: pa.ListArray) -> pa.StructArray:
    texts, (bounds, offsets) = rows.field("text"), unpack_lists(intervals)
    counts, removed, spans, kept = [], [], [], []
    for row, text in enumerate(to_utf8_bytes(texts)):
        starts, ends = find_word_bounds(text)
        counts.append(len(starts))
        spans.append(_merge_intervals(bounds[offsets[row] : offsets[row + 1]]))
        removed.append(sum(end - start for start, end in spans[-1]))
        kept.append(_delete_spans(text, starts, ends, spans[-1]))
    kept = pa.array(
        kept, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    columns = [
        pa.array(counts, pa.int64()),
        pa.array(removed, pa.int64()),
        pa.array(spans, _SPANS_TYPE),
        kept,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "spans", "kept"]
    )


def _merge_intervals(bounds: np.ndarray) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(bounds.reshape(-1, 2).tolist()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _delete_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Each span goes with the white space before it, or with that after it if it opens the text."""
    pieces, resume = [], 0
    for first, stop in spans:
        if first:
            pieces.append(text[resume : ends[first - 1]])
            resume = ends[stop - 1]
        else:
            resume = starts[stop] if stop < len(starts) else len(text)
    return b"".join([*pieces, text[resume:]])
