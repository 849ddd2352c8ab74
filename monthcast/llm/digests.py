"""Compact digests of large operator outputs, used to compare two runs."""

import hashlib
import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.ragged import unpack_lists
from monthcast.llm.workers import make_arrow_udf, map_partitions

_CONVERSATION_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def ids_sha256(ids_col: str) -> Column:
    """Return the SHA-256 of the ids, formatted as space-separated decimals."""
    return F.sha2(F.array_join(F.col(ids_col).cast("array<string>"), " "), 256)


def ids_crc32(spark: SparkSession, ids_col: str) -> Column:
    """Return the CRC-32 of the ids, encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
        values, offsets = unpack_lists(id_lists)
        return pa.array(
            map(zlib.crc32, np.split(values.astype("<u4"), offsets[1:-1])), pa.int64()
        )

    return make_arrow_udf(spark, compute_checksums, "long")(ids_col)


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Return one digest row per conversation from the output of ``ChatTemplate.read_back``.

    Single-part conversations are hashed before the shuffle, so only the text of multi-part conversations is shuffled.
    Their parts are streamed in order rather than collected in memory.
    """

    def digest_if_single_part(text: Column) -> Column:
        return F.when(F.col("whole"), F.unhex(F.sha2(text, 256))).otherwise(
            text.cast("binary")
        )

    turn_texts = F.zip_with(
        "roles",
        "texts",
        lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")),
    )
    loss_text = F.array_join("loss_texts", "")
    part_summaries = parts.select(
        "conv_id",
        "part",
        "whole",
        F.size("roles").alias("n_turns"),
        digest_if_single_part(F.array_join(turn_texts, "")).alias("turns"),
        F.length(loss_text).alias("loss_chars"),
        digest_if_single_part(loss_text).alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )
    sorted_parts = part_summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_partitions(sorted_parts, _digest_partition, _CONVERSATION_DIGEST_SCHEMA)


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        (conv_id, *_digest_conversation(conv_parts))
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield list(zip(*rows, strict=True))


def _digest_conversation(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for part in parts:
        turn_count += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
        if part["whole"]:
            return (
                turn_count,
                part["turns"].hex(),
                loss_chars,
                part["loss"].hex(),
                formatted_chars,
            )
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
