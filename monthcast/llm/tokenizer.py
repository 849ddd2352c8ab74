"""Apply Hugging Face ``tokenizers`` files to Arrow batches.

Words repeat heavily within a batch, so texts are split at spaces that no token can span, and each distinct
*space-prefixed word* (a word together with its leading space) is encoded only once.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders

from monthcast.llm.ragged import (
    concat_lists,
    list_offsets,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_IDS_TYPE = pa.list_(pa.int32())
EncodeWords = Callable[[pa.Array], pa.ListArray]

# Bytes that byte-level vocabularies map to themselves. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)
# Possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's  4 o'clock,\n in the café: one of the 12 !? \t words "
_WORDS_PER_STRING = 64


class TokenizerFile:
    """A tokenizer JSON file, read on the driver and broadcast. Its size depends on the vocabulary size."""

    def __init__(self, spark: SparkSession, path: str | Path):
        self._content = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> "TokenizerFile":
        """Read the file ``name`` from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(spark, Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name))

    def load(self) -> "BatchTokenizer":
        """Return the tokenizer, which is built once per process and cached."""
        return _load_tokenizer(self._content.value)


class BatchTokenizer:
    """Encodes like ``tokenizers`` without adding special tokens, truncating or padding. Null texts count as empty."""

    def __init__(self, content: str):
        self._content = content
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.post_processor = None
        self.added = {
            token.content: token_id
            for token_id, token in self.library.get_added_tokens_decoder().items()
        }
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self.added)]
        ] = False
        self._encode_cached = WordCache(self._encode_by_library)
        words, _ = self.spaced_words(pa.array([_PROBE_TEXT]))
        per_word_ids = [
            token_id
            for word in words.to_pylist()
            for token_id in self.library.encode(word).ids
        ]
        if per_word_ids != self.library.encode(_PROBE_TEXT).ids:
            raise ValueError(
                "This tokenizer does not encode words independently of each other"
            )

    def model(self) -> dict:
        """Return the ``model`` section of the tokenizer file: the vocabulary, merges and their settings."""
        return json.loads(self._content)["model"]

    def spaced_words(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts losslessly into space-prefixed words. Return the words and each text's offset into them."""
        data, offsets = unpack_bytes(texts)
        is_boundary = self._is_cut(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_bytes(data, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def encode(
        self, texts: pa.Array, encode_words: EncodeWords | None = None
    ) -> pa.ListArray:
        """Return each text's token IDs. ``encode_words`` overrides the encoder for distinct space-prefixed words."""
        words, offsets = self.spaced_words(texts)
        words = words.dictionary_encode()
        return concat_lists(
            (encode_words or self._encode_cached)(words.dictionary).take(words.indices),
            offsets,
        )

    def encode_with_end(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, with ``end_id`` appended to each text, and the offset of each text."""
        ids, offsets = unpack_lists(self.encode(texts))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode token IDs like ``tokenizers`` with special tokens kept. Null and unknown IDs are skipped."""
        pieces, separator = self._pieces
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(pieces)))
        offsets = list_offsets(ids)
        tokens = pack_lists(
            pieces.take(np.delete(flat_ids, unknown)),
            offsets - np.searchsorted(unknown, offsets),
        )
        texts = pc.binary_join(tokens, separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _pieces(self) -> tuple[pa.BinaryArray, bytes]:
        """The decoded bytes of each token ID, and the separator between tokens."""
        tokens = [
            self.library.id_to_token(token_id)
            for token_id in range(self.library.get_vocab_size())
        ]
        if self.library.decoder is None:
            return pa.array(tokens, pa.binary()), b" "
        if not isinstance(self.library.decoder, decoders.ByteLevel):
            raise ValueError(
                "Only tokenizers with a byte-level decoder or none can decode"
            )
        pieces = [
            (
                token
                if token in self.added
                else token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            )
            for token in tokens
        ]
        return pa.array(pieces, pa.binary()), b""

    def _encode_by_library(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, which halves the tokenizer's work, then split by token offsets."""
        data, offsets = unpack_bytes(words)
        is_chunk_start = ~self._is_cut(data, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_STRING] = is_chunk_start[-1] = True
        ids, token_starts, chunk_offset = [], [], 0
        for chunk in pack_bytes(data, offsets[is_chunk_start], pa.string()).to_pylist():
            encoding = self.library.encode(chunk, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [chunk_offset + start for start, _ in encoding.offsets]
            chunk_offset += len(chunk)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        return pack_lists(
            pa.array(ids, pa.int32()), np.searchsorted(token_starts, word_starts)
        )

    def _is_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are a space followed by a word in the same text."""
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[offsets - 1] = False
        return is_boundary


class WordCache:
    """Caches token IDs by word across batches. When full, evicts the newer half, since frequent words appear early."""

    def __init__(self, encode_words: EncodeWords, most_bytes: int = 40 << 20):
        self._encode_words = encode_words
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._most_bytes:
            self._words, self._ids = (
                array[: len(array) // 2] for array in (self._words, self._ids)
            )
        # Build the hash table from the batch rather than the larger cache to keep it small.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words)
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def _load_tokenizer(content: str) -> BatchTokenizer:
    return BatchTokenizer(content)
