"""Store the token IDs of a corpus as ORC files, sorted by ascending document ID.

ORC stores token IDs and document lengths as run-length encoded integer streams, in stripes that tasks read in parallel.
Each stripe has a row index with min/max statistics and a Bloom filter on the document ID for every 1,000 rows.
Predicate pushdown on ``doc_id`` can therefore skip files, stripes and row groups using metadata alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.ragged import lengths_to_offsets, pack_lists
from monthcast.llm.tokenizer import TokenizerFile
from monthcast.llm.workers import map_partitions
from monthcast.sources.small import create_small_df
from monthcast.storage import Location

_SHARDS, _MANIFEST = "shards", "manifest.json"
_SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.rows.between.memory.checks": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


@dataclass(frozen=True)
class TokenStore:
    """A directory of shards, range-partitioned by document ID, with a manifest of their offsets in the token stream.

    The manifest is written last and acts as a commit marker, so a readable store is always complete.
    """

    folder: Location

    def write(
        self,
        documents_df: DataFrame,
        tokenizer: TokenizerFile,
        *,
        end_id: int,
        shards: int | None = None,
        stripe_bytes: int = 16 << 20,
    ) -> "TokenStore":
        """Tokenize each document, append ``end_id`` and write the result. Fails if the directory already has shards.

        Null or empty text produces only ``end_id``. Null document IDs sort last, and rows with duplicate IDs are all
        kept, ordered by text hash. Other columns are ignored. By default, Spark chooses the number of ``shards``.
        """

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in batches:
                ids, offsets = tokenizer.load().encode_with_end(batch["text"], end_id)
                starts = tokens_written + offsets[:-1]
                yield [
                    batch["doc_id"],
                    np.full(len(batch), shard),
                    starts,
                    np.diff(offsets),
                    pack_lists(ids, offsets),
                ]
                tokens_written += len(ids)

        # Sort before tokenizing, because range partitioning evaluates its input twice.
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        texts_df = documents_df.select(F.col("doc_id").cast("long"), "text")
        sharded_df = (
            texts_df.repartitionByRange(shards, *sort_keys)
            if shards
            else texts_df.repartitionByRange(*sort_keys)
        )
        tokens_df = map_partitions(
            sharded_df.sortWithinPartitions(*sort_keys), encode_partition, _SCHEMA
        )
        tokens_df.write.options(**_ORC_OPTIONS).option(
            "orc.stripe.size", stripe_bytes
        ).orc((self.folder / _SHARDS).path)

        shard_sizes = dict(
            sorted(self._rows().groupBy("shard").agg(F.sum("n_tokens")).collect())
        )
        *starts, total = lengths_to_offsets(list(shard_sizes.values())).tolist()
        manifest = {
            "end_id": end_id,
            "tokens": total,
            "shard_starts": list(zip(shard_sizes, starts, strict=True)),
        }
        (self.folder / _MANIFEST).create_json(manifest)
        return self

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` without a shuffle."""
        starts = (self.folder / _MANIFEST).read_json()["shard_starts"]
        # Safe to broadcast: two numbers per file is smaller than the file listing itself.
        shards_df = F.broadcast(
            create_small_df(self.folder.spark, "shard int, shard_start long", starts)
        )
        start = F.col("shard_start") + F.col("start_in_shard")
        return (
            self._rows()
            .join(shards_df, "shard")
            .select("doc_id", start.alias("start"), "n_tokens", "ids")
        )

    def _rows(self) -> DataFrame:
        return self.folder.spark.read.schema(_SCHEMA).orc((self.folder / _SHARDS).path)
