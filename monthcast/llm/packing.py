"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Pieces of equal length are interchangeable, so one packing plan is computed for the corpus from the length histogram.
The plan has one slot per piece, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.configurations import Configuration, plan_configurations
from monthcast.llm.keys import SALT, with_salt
from monthcast.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_bytes,
    places,
)
from monthcast.llm.tokenizer import TokenizerFile
from monthcast.llm.workers import make_arrow_udf, map_batches
from monthcast.storage import materialize

_ID_DTYPE = np.dtype("<u4")


def split_into_pieces(
    documents: DataFrame, tokenizer: TokenizerFile, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32 bytes). ``end_id`` is
    appended to each document, so a null or empty text yields one token. Long documents are split from the end, so only
    the first piece can be shorter than ``capacity``. No rows are filtered or deduplicated. Other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = tokenizer.load().encode_with_end(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_index = lengths_to_parent_indices(piece_counts)
        piece_index = places(piece_counts)
        end = doc_lengths[doc_index] - capacity * (
            piece_counts[doc_index] - 1 - piece_index
        )
        start = np.maximum(end - capacity, 0)
        id_bytes = pack_bytes(
            ids.astype(_ID_DTYPE),
            _ID_DTYPE.itemsize * lengths_to_offsets(end - start),
            pa.binary(),
        )
        return [
            batch["doc_id"].take(doc_index),
            piece_index,
            start,
            end - start,
            id_bytes,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(documents.select("doc_id", "text"), split_batch, schema)


def pack_pieces(pieces: DataFrame, *, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Requires ``doc_id``, ``piece`` and ``length``; all other columns pass through. Sequences are numbered from 0 and
    have no gaps. Duplicate rows each get their own slot. Raises an error if a length is null or does not fit.
    """
    row = F.struct(*pieces.drop("sequence_id", "offset")).alias("row")
    salted = materialize(
        with_salt(pieces.select("length", row), "row.doc_id", "row.piece"), "pieces"
    )

    # One length may cover much of the corpus. To avoid skew, rank within each salt bucket and add cumulative counts.
    bucket_counts = salted.groupBy("length", SALT).count()
    length_counts = dict(
        bucket_counts.groupBy(F.coalesce("length", F.lit(0))).sum("count").collect()
    )
    length_window = Window.partitionBy("length").orderBy(SALT)
    rank_offsets = bucket_counts.select(
        "length",
        SALT,
        (F.sum("count").over(length_window) - F.col("count")).alias("first_rank"),
    )
    bucket_window = Window.partitionBy("length", SALT).orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("first_rank") + F.row_number().over(bucket_window) - 1
    ranked = salted.join(rank_offsets, ["length", SALT]).withColumn("rank", rank)

    slots = _Slots.of(plan_configurations(length_counts, capacity))
    assign_slot = make_arrow_udf(
        pieces.sparkSession, slots.place, "struct<sequence_id: long, offset: long>"
    )
    return ranked.select("row", assign_slot("length", "rank").alias("place")).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class _Slots:
    """Run-length encoded slots of a packing plan, sorted by length, with one run per (configuration, length) pair."""

    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    per_sequence: np.ndarray
    first_slot: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Configuration]) -> "_Slots":
        runs, sequence_id = [], 0
        for lengths, num_sequences in sorted(plan.items()):
            offset = 0
            for length, num_pieces in Counter(lengths).items():
                runs.append(
                    (
                        length,
                        sequence_id,
                        offset,
                        num_pieces,
                        num_sequences * num_pieces,
                    )
                )
                offset += length * num_pieces
            sequence_id += num_sequences
        *columns, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(*columns, lengths_to_offsets(run_sizes))

    def place(self, lengths: pa.Array, ranks: pa.Array) -> pa.StructArray:
        slot = (
            self.first_slot[np.searchsorted(self.length, lengths.to_numpy())]
            + ranks.to_numpy()
        )
        run = np.searchsorted(self.first_slot, slot, side="right") - 1
        sequence_index, piece_index = np.divmod(
            slot - self.first_slot[run], self.per_sequence[run]
        )
        columns = [
            self.first_sequence[run] + sequence_index,
            self.first_offset[run] + piece_index * self.length[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])
