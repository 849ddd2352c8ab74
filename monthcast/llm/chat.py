"""Chat templating for training data, applied at the token level rather than by string concatenation.

Roles and texts are tokenized separately, and markers are inserted between them as reserved IDs above the vocabulary
range. Input text therefore cannot inject a marker, and no token crosses a loss mask boundary. Control tokens in the
text are also escaped, so that the formatted string is as unambiguous as the token IDs.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.ragged import (
    list_offsets,
    lengths_to_offsets,
    pack_lists,
    unpack_lists,
)
from monthcast.llm.tokenizer import TokenizerFile
from monthcast.llm.workers import map_batches

_KEY_SCHEMA = "conv_id long, part struct<block: long, slice: int>, whole boolean"


class ControlTokenEscaper:
    """Escapes control tokens by inserting a backslash after the first character, even if already escaped."""

    def __init__(self, control_tokens: Sequence[str]):
        suffix_chars = "".join(token[1:] for token in control_tokens)
        if any(
            len(token) < 2 or "\\" in token or token[0] in suffix_chars
            for token in control_tokens
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and a start that none has inside"
            )
        token_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in control_tokens
        ]
        prefix_pattern = "|".join(
            rf"{prefix}(?=\\*{suffix})" for prefix, suffix in token_parts
        )
        self._plain = re.compile(f"({prefix_pattern})")
        self._escaped = re.compile(rf"({prefix_pattern})\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as start marker, role, separator marker, text and end marker.

    The tokenizer must round-trip text losslessly, as byte-level tokenizers do. ``other_controls`` are escaped along
    with the markers and the tokenizer's added tokens. The loss mask covers the texts of ``trained_roles`` and, with
    ``train_on_end``, their end markers.
    """

    tokenizer: TokenizerFile
    markers: tuple[str, str, str] = ("<s>", "[TEXT]", "</s>")
    other_controls: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def format(self, turns: DataFrame, *, part_turns: int = 512) -> DataFrame:
        """Format conversations into rows of ``conv_id``, ``part``, ``whole``, ``ids``, ``loss_mask`` and ``formatted``.

        ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. To avoid collecting
        a huge conversation in one task, a new row starts every ``part_turns`` turn numbers, and no row holds more than
        that many turns. Ordering by ``part`` reconstructs the conversation, and ``whole`` is true if it has only one
        row. Null roles and texts are treated as empty, null turn numbers sort last, ties are broken by role and text,
        duplicate rows are kept, and rows with a null ``conv_id`` form a single conversation.
        """
        role, text = (
            F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
        )
        block = F.coalesce(
            F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1)
        ).alias("block")
        # Wrap the ID in a struct to make the join key null-safe.
        keyed_df = turns.select(
            F.struct("conv_id").alias("key"), "turn", block, role, text
        )
        is_split = (F.count("*").over(Window.partitionBy("key")) > 1) | (
            F.col("count") > part_turns
        )
        split_blocks_df = (
            keyed_df.groupBy("key", "block")
            .count()
            .select("key", "block", is_split.alias("split"))
            .filter("split")
        )

        position = (
            F.row_number().over(
                Window.partitionBy("key", "block").orderBy("turn", "role", "text")
            )
            - 1
        )
        part = F.struct("block", "slice").alias("part")
        is_whole = F.isnull("split").alias("whole")
        parts_df = (
            keyed_df.withColumn("place", position)
            .groupBy(
                "key",
                "block",
                F.floor(F.col("place") / part_turns).cast("int").alias("slice"),
            )
            .agg(
                F.sort_array(
                    F.collect_list(
                        F.struct("place", F.array("role", "text").alias("pair"))
                    )
                ).alias("turns")
            )
            .join(split_blocks_df, ["key", "block"], "left")
            .select(
                "key.conv_id", part, is_whole, F.flatten("turns.pair").alias("segments")
            )
        )
        value_schema = "ids array<int>, loss_mask array<boolean>, formatted string"
        return map_batches(parts_df, self._assemble, f"{_KEY_SCHEMA}, {value_schema}")

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Decode token IDs and loss masks into unescaped ``roles``, ``texts`` and ``loss_texts``, plus ``formatted``."""
        value_schema = "roles array<string>, texts array<string>, loss_texts array<string>, formatted string"
        tokens_df = formatted_df.select("conv_id", "part", "whole", "ids", "loss_mask")
        return map_batches(tokens_df, self._parse, f"{_KEY_SCHEMA}, {value_schema}")

    def _escaper(self) -> ControlTokenEscaper:
        return ControlTokenEscaper(
            [*self.markers, *self.other_controls, *self.tokenizer.load().added]
        )

    def _marker_ids(self) -> np.ndarray:
        return self.tokenizer.load().library.get_vocab_size() + np.arange(
            3, dtype=np.int32
        )

    def _assemble(self, batch: pa.RecordBatch) -> list:
        segments = batch["segments"].flatten().to_pylist()
        turn_offsets = list_offsets(batch["segments"]) // 2
        escaped_segments = list(map(self._escaper().escape, segments))
        content_ids, segment_offsets = unpack_lists(
            self.tokenizer.load().encode(pa.array(escaped_segments, pa.string()))
        )

        insert_positions = np.column_stack(
            [segment_offsets[:-1:2], segment_offsets[1::2], segment_offsets[2::2]]
        ).ravel()
        ids = np.insert(
            content_ids,
            insert_positions,
            np.resize(self._marker_ids(), len(insert_positions)),
        )
        start_positions, separator_positions, end_positions = (
            (insert_positions + np.arange(len(insert_positions))).reshape(-1, 3).T
        )

        is_trained_role = np.array(
            [role in self.trained_roles for role in segments[::2]], bool
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[separator_positions[is_trained_role] + 1] += 1
        mask_deltas[end_positions[is_trained_role] + self.train_on_end] -= 1
        loss_mask = np.cumsum(mask_deltas[:-1]) > 0

        token_offsets = np.append(start_positions, len(ids))[turn_offsets]
        formatted_texts = self._render(escaped_segments, turn_offsets)
        return [
            *_keys(batch),
            pack_lists(ids, token_offsets),
            pack_lists(loss_mask, token_offsets),
            formatted_texts,
        ]

    def _parse(self, batch: pa.RecordBatch) -> list:
        (ids, token_offsets), (loss_mask, _) = unpack_lists(batch["ids"]), unpack_lists(
            batch["loss_mask"]
        )
        start_id, separator_id, _ = self._marker_ids()
        turn_starts = np.flatnonzero(ids == start_id)
        segment_starts = np.flatnonzero((ids == start_id) | (ids == separator_id))
        turn_offsets = np.searchsorted(turn_starts, token_offsets)
        unescape = self._escaper().unescape

        def decode_spans(token_mask: np.ndarray, starts: np.ndarray) -> list[str]:
            span_offsets = lengths_to_offsets(token_mask)[np.append(starts, len(ids))]
            return (
                self.tokenizer.load()
                .decode(pack_lists(ids[token_mask], span_offsets))
                .to_pylist()
            )

        escaped_segments = decode_spans(ids < start_id, segment_starts)
        loss_texts = decode_spans((ids < start_id) & loss_mask, turn_starts)
        turn_columns = (
            pa.array(map(unescape, values), pa.string())
            for values in (escaped_segments[::2], escaped_segments[1::2], loss_texts)
        )
        list_columns = (pack_lists(column, turn_offsets) for column in turn_columns)
        return [
            *_keys(batch),
            *list_columns,
            self._render(escaped_segments, turn_offsets),
        ]

    def _render(
        self, escaped_segments: list[str], turn_offsets: np.ndarray
    ) -> list[str]:
        start_marker, separator, end_marker = self.markers
        turns = [
            start_marker + role + separator + text + end_marker
            for role, text in batched(escaped_segments, 2)
        ]
        return ["".join(turns[start:end]) for start, end in pairwise(turn_offsets)]


def _keys(batch: pa.RecordBatch) -> list[pa.Array]:
    return [batch["conv_id"], batch["part"], batch["whole"]]
