"""Exact BPE encoding: repeatedly merge the adjacent pair with the lowest rank, breaking ties leftmost first."""

import heapq
import re

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from monthcast.llm.ragged import lengths_to_offsets, pack_lists
from monthcast.llm.tokenizer import BatchTokenizer

_REMOVED = -1
# Each added token is represented by one placeholder character from this code point up, above the byte-level alphabet.
_FIRST_ADDED_ID = 0x200
# Vectorized merging iterates once per merge of the longest pre-token, so longer ones use a heap. Results are identical.
_MAX_VECTORIZED_LENGTH = 128


class BpeEncoder:
    """Encodes words with byte-level BPE merge rules, using the library only for normalization and pre-tokenization."""

    def __init__(self, tokenizer: BatchTokenizer):
        model = tokenizer.model()
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain byte-level BPE files are supported")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""

        normalizer = tokenizer.library.normalizer
        self._normalize = str if normalizer is None else normalizer.normalize_str
        self._split = tokenizer.library.pre_tokenizer.pre_tokenize_str
        self._added = {
            token: chr(code)
            for code, token in enumerate(tokenizer.added, _FIRST_ADDED_ID)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(tokenizer.added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})").split

        self._inner_ids, self._final_ids = np.zeros(
            (2, _FIRST_ADDED_ID + len(self._added)), np.int64
        )
        self._inner_ids[_FIRST_ADDED_ID:] = self._final_ids[_FIRST_ADDED_ID:] = list(
            tokenizer.added.values()
        )
        for char in ByteLevel.alphabet():
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )
        self._no_merge = len(pairs)
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        sorted_entries = [
            *sorted(self._rank_of.items()),
            (np.iinfo(np.int64).max, self._no_merge),
        ]
        self._pair_keys, self._pair_ranks = np.array(sorted_entries).T.copy()

    def encode(self, words: pa.Array) -> pa.ListArray:
        pretokens, word_offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            for part in self._around_added(word):
                if part in self._added:
                    pretokens.append(self._added[part])
                else:
                    pretokens += [
                        pretoken for pretoken, _ in self._split(self._normalize(part))
                    ]
            word_offsets.append(len(pretokens))

        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(pretokens).encode("utf-16-le"), "<u2")
        ids = self._inner_ids[code_points]
        ids[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]

        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        self._merge_side_by_side(
            ids, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for start, end in zip(
            offsets[:-1][~is_short], offsets[1:][~is_short], strict=True
        ):
            ids[start:end] = self._merge_with_heap(ids[start:end].tolist())
        keep_mask = ids != _REMOVED
        return pack_lists(
            ids[keep_mask].astype(np.int32),
            lengths_to_offsets(keep_mask)[offsets[word_offsets]],
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], self._no_merge
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge ``ids`` in place at the ``active`` indices, applying each pre-token's lowest-rank merge per step."""
        ranks = self._ranks(ids[active], np.roll(ids[active], -1))
        ranks[lengths_to_offsets(lengths)[1:] - 1] = self._no_merge
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != self._no_merge
            rank, pos = np.divmod(best_merges[has_merge], 1 << 32)
            ids[active[pos]], ids[active[pos + 1]], ranks[pos] = (
                self._merged_ids[rank],
                _REMOVED,
                self._no_merge,
            )

            inner_pos = pos[pos > offsets[:-1][has_merge]]
            ranks[inner_pos - 1] = self._ranks(
                ids[active[inner_pos - 1]], ids[active[inner_pos]]
            )
            inner_pos = pos[pos + 2 < offsets[1:][has_merge]]
            ranks[inner_pos] = self._ranks(
                ids[active[inner_pos]], ids[active[inner_pos + 2]]
            )

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_with_heap(self, ids: list[int]) -> list[int]:
        ids = [_REMOVED, *ids, _REMOVED]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids) - 1)
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right = next_pos[pos]
                ids[pos], ids[right] = int(self._merged_ids[rank]), _REMOVED
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return ids[1:-1]
