"""BPE encoding and decoding, with encoding accelerated by a transducer lexicon of frequent corpus words.

Word frequencies are counted in a single pass. The most frequent words are encoded once and compiled into a file that
every Python worker memory-maps, so each machine holds a single copy. Encoding then requires no shuffle: it looks words
up in the lexicon and runs BPE merges only on misses. The lexicon affects performance only, never the token IDs.
"""

import io
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.merges import BpeEncoder
from monthcast.llm.tokenizer import (
    BatchTokenizer,
    EncodeWords,
    TokenizerFile,
    WordCache,
)
from monthcast.llm.transducer import Transducer, compile_transducer
from monthcast.llm.workers import make_arrow_udf, map_batches
from monthcast.shipping import write_shared_file

_MAX_LOOKUP_WORD_BYTES = 64


@dataclass(frozen=True)
class LexiconCodec:
    """BPE codec that matches the ``tokenizers`` library's output, without adding or skipping special tokens."""

    tokenizer: TokenizerFile
    lexicon_file: str

    @classmethod
    def compile(
        cls, documents: DataFrame, tokenizer: TokenizerFile, *, words: int = 100_000
    ) -> "LexiconCodec":
        """Build a codec from the ``words`` most frequent words in ``documents`` that occur more than once."""
        spark = documents.sparkSession
        word_counts_df = map_batches(
            documents.select("text"),
            lambda batch: tokenizer.load()
            .spaced_words(batch.column(0))[0]
            .value_counts()
            .flatten(),
            "word string, count long",
        )
        frequent_words = (
            word_counts_df.filter(F.octet_length("word") <= _MAX_LOOKUP_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > 1)
            .orderBy(F.desc("count"), "word")
            .limit(words)
            .toArrow()["word"]
            .combine_chunks()
        )
        token_ids = BpeEncoder(tokenizer.load()).encode(frequent_words)
        buffer = io.BytesIO()
        np.save(
            buffer,
            compile_transducer(
                dict(
                    zip(frequent_words.to_pylist(), token_ids.to_pylist(), strict=True)
                )
            ),
        )
        shared_file = write_shared_file(spark, "lexicon", "npy", buffer.getvalue())
        spark.sparkContext.addFile(shared_file.path)
        return cls(tokenizer, shared_file.name)

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the token IDs of each full text. Null text yields an empty array."""
        encode_udf = make_arrow_udf(
            df.sparkSession,
            lambda texts: self.tokenizer.load().encode(texts, self._encode_words),
            "array<int>",
        )
        return df.withColumn(output_col, encode_udf(text_col))

    def decode(
        self, df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the text decoded from ``ids_col``. Null input yields an empty string."""
        decode_udf = make_arrow_udf(
            df.sparkSession,
            lambda token_ids: self.tokenizer.load().decode(token_ids),
            "string",
        )
        return df.withColumn(output_col, decode_udf(ids_col))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        in_lexicon, lexicon_ids = Transducer(
            np.load(SparkFiles.get(self.lexicon_file), mmap_mode="r")
        ).look_up(words)
        fallback_ids = _build_cached_encoder(self.tokenizer.load())(
            words.filter(~in_lexicon)
        )
        indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        return pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices)


@lru_cache(maxsize=1)
def _build_cached_encoder(tokenizer: BatchTokenizer) -> EncodeWords:
    return WordCache(BpeEncoder(tokenizer).encode)
