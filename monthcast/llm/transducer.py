"""A minimal acyclic finite-state transducer from words to token IDs, stored as a flat, memory-mappable array.

Each arc consumes a byte and emits the common output prefix of all words reachable through it. With outputs pushed
towards the root, states with identical arcs are equivalent, and merging them shares suffixes (Mihov and Maurel, 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from monthcast.llm.ragged import lengths_to_offsets, pack_lists, places, unpack_bytes

_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1
_FINAL_STATE = 0


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> np.ndarray:
    """Compile ``entries`` into an array laid out as: root, key count, keys, targets, output offsets and outputs."""
    states: dict[tuple, int] = {(): _FINAL_STATE}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(
            words,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else _END_LABEL,
        ):
            arc_words = list(group)
            prefix = (
                commonprefix([ids for _, ids in arc_words])
                if len(arc_words) > 1
                else arc_words[0][1]
            )
            target = (
                _FINAL_STATE
                if label == _END_LABEL
                else build_state(arc_words, depth + 1, len(prefix))
            )
            arcs.append((label, target, prefix[num_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(
        sorted((word.encode(), tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = [
        (state * _NUM_LABELS + label, *rest)
        for out_arcs, state in states.items()
        for label, *rest in out_arcs
    ]
    # Append a sentinel arc after the last state so that a binary search for a missing key stays in bounds.
    keys, targets, outputs = zip(
        *arcs, (len(states) * _NUM_LABELS, _FINAL_STATE, ()), strict=True
    )
    offsets = lengths_to_offsets([len(ids) for ids in outputs])
    return np.fromiter(
        chain((root, len(keys)), keys, targets, offsets, *outputs), np.int64
    )


class Transducer:
    """Looks up words in a compiled transducer array without copying it."""

    def __init__(self, array: np.ndarray):
        self._root, num_keys = array[:2]
        self.arc_count = num_keys - 1
        sections = np.split(
            np.asarray(array[2:]), [num_keys, 2 * num_keys, 3 * num_keys + 1]
        )
        self._keys, self._targets, self._output_offsets, self._outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and their token IDs. Vectorized across words, one byte per step."""
        data, offsets = unpack_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        path_lengths = np.diff(offsets) + 1
        paths = np.zeros(len(labels), np.int64)
        found = np.zeros(len(words), bool)

        active = np.arange(len(words))
        position = lengths_to_offsets(path_lengths)[:-1]
        state = self._root
        while len(active):
            label = labels[position]
            key = state * _NUM_LABELS + label
            arc = paths[position] = np.searchsorted(self._keys, key)
            matched = self._keys[arc] == key
            found[active[matched & (label == _END_LABEL)]] = True
            has_next = matched & (label != _END_LABEL)
            active = active[has_next]
            position = position[has_next] + 1
            state = self._targets[arc[has_next]]

        traversed_arcs = paths[np.repeat(found, path_lengths)]
        output_starts = self._output_offsets[traversed_arcs]
        counts = self._output_offsets[traversed_arcs + 1] - output_starts
        ids = self._outputs[np.repeat(output_starts, counts) + places(counts)].astype(
            np.int32
        )
        return found, pack_lists(
            ids, lengths_to_offsets(counts)[lengths_to_offsets(path_lengths[found])]
        )
