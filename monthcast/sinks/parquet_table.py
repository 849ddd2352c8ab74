"""Parquet tables with atomic commits and upserts.

Spark cannot merge into plain Parquet, and overwriting a folder that the same plan reads destroys it. Every write
therefore goes to new folders, followed by a small commit file listing the table's current folders. A job that fails
before committing leaves the table unchanged, and readers never see partial writes. Concurrent writers are unsupported.

Upserts are merge-on-read: each commits only its own rows, as a *patch* that supersedes older rows with the same keys.
Patches are compacted into their partitions immediately after a standalone upsert, but only periodically for a stream,
so the cost of a micro-batch is proportional to the rows it changes.

By default, a write shuffles rows by partition to produce fewer, larger files. With ``rebalance=False``, each task
writes its own rows, one file per partition. This suits wide rows that are already spread over well-sized tasks.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast.sinks.checks import TableCatalog, require_columns
from monthcast.storage import Location

UNPARTITIONED = "0"
BY_MONTH = "aniomes"
BY_MONTH_OF_DATE = "year(fechafiltro) * 100 + month(fechafiltro)"

_PARTITION = "table_partition"
_PATCHES_PER_FOLD = 16

# Maps each partition to its data folders.
PartitionFolders = dict[str, list[str]]


class Batch(NamedTuple):
    """An increasing batch ID per writer. Tables skip batches that are already committed, so replays are idempotent."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Commit:
    version: int
    schema: dict
    partition_by: str
    folders: PartitionFolders = field(default_factory=dict)
    last_written: PartitionFolders = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    patches: list[PartitionFolders] = field(default_factory=list)
    patch_keys: list[str] = field(default_factory=list)


class ParquetTable:
    """A Parquet table stored in a folder and named after the last path component. Implements ``Sink``."""

    def __init__(self, location: Location, catalog: TableCatalog | None = None):
        """Open an existing table. With a ``catalog``, writes must also match the columns registered there."""
        self.location = location
        self._catalog = catalog
        versions = [
            name.removesuffix(".json")
            for name in (location / "commits").children()
            if name.endswith(".json")
        ]
        if not versions:
            raise FileNotFoundError(f"There is no table at {location.path}")
        self._known = _Commit(
            **_get_commit_path(location, max(map(int, versions))).read_json()
        )
        self.schema = StructType.fromJson(self._known.schema)
        self.partition_by = self._known.partition_by

    @classmethod
    def create(
        cls,
        location: Location,
        schema: StructType | str,
        partition_by: str = UNPARTITIONED,
        catalog: TableCatalog | None = None,
    ) -> "ParquetTable":
        """Open the table, creating it if it doesn't exist.

        ``partition_by`` is a low-cardinality integer SQL expression, such as the month. An upsert rewrites only the
        affected partitions, so the expression must depend only on the upsert keys.
        """
        first_commit_path = _get_commit_path(location, 0)
        if not first_commit_path.exists():
            spark_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            first_commit_path.create_json(
                asdict(_Commit(0, spark_schema.toNullable().jsonValue(), partition_by))
            )
        return cls(location, catalog)

    @classmethod
    def copy_of(
        cls,
        df: DataFrame,
        location: Location,
        partition_by: str = UNPARTITIONED,
        catalog: TableCatalog | None = None,
        *,
        rebalance: bool = True,
    ) -> "ParquetTable":
        """Open a table initialized from ``df``. The rows are copied only on the first call."""
        cls.create(location, df.schema, partition_by).append(
            df, batch=Batch("first copy", 0), rebalance=rebalance
        )
        return cls(location, catalog)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commit = self._current()
        return self._patched(commit, commit.folders)

    def read_matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows whose keys occur in ``keys_df``, pruning partitions that cannot contain them."""
        partitions = [
            str(partition)
            for (partition,) in self._partitions_of(keys_df, keys).collect()
        ]
        stored_df = self._patched(self._current(), partitions)
        return stored_df.join(keys_df.select(*keys), list(keys), "left_semi").select(
            *stored_df.columns
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the latest write, which are enough to update a downstream table incrementally."""
        return self._scan(self._current().last_written)

    def check(self, df: DataFrame) -> None:
        if self._catalog:
            self._catalog.check(self.location.name, df)
        require_columns(self.location.name, self.schema.names, df.columns)

    def refusals(self, df: DataFrame) -> dict[str, Column]:
        return {}

    def has(self, batch: Batch | None) -> bool:
        """Return whether ``batch``, or a later batch from the same writer, has been committed."""
        return (
            batch is not None
            and self._current().batches.get(batch.writer, -1) >= batch.number
        )

    def append(
        self, df: DataFrame, *, batch: Batch | None = None, rebalance: bool = True
    ) -> None:
        self.check(df)
        if not self.has(batch):
            self._fold()
            base = self._current()
            new_folders = self._write(df, rebalance)
            merged = {
                partition: base.folders.get(partition, []) + paths
                for partition, paths in new_folders.items()
            }
            self._commit(
                base, batch, folders=base.folders | merged, last_written=new_folders
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        batch: Batch | None = None,
        rebalance: bool = True,
    ) -> None:
        """Upsert ``df``, replacing stored rows that have the same keys.

        With ``combine``, matching rows are merged instead of replaced: it receives their union with ``df`` and
        returns the rows to store. It must return the incoming rows unchanged when there is nothing to merge.
        """
        self.check(df)
        self._partitions_of(df, keys)
        if self.has(batch):
            return
        if self._current().patch_keys != list(keys):
            self._fold()
        base = self._current()
        # Write first so that the input is computed only once and the affected partitions are known.
        new_folders = self._write(df, rebalance)
        if combine and _select_partitions(base.folders, new_folders):
            incoming_df = self._scan(new_folders)
            matched_df = self._patched(base, new_folders).join(
                incoming_df.select(*keys), list(keys), "left_semi"
            )
            new_folders = self._write(
                combine(incoming_df.unionByName(matched_df)), rebalance
            )
        patches = [
            patch
            for patch in (*base.patches, _select_partitions(new_folders, base.folders))
            if patch
        ]
        folders = new_folders | base.folders
        self._commit(
            base,
            batch,
            folders=folders,
            last_written=new_folders,
            patches=patches,
            patch_keys=list(keys),
        )
        if batch is None or len(patches) >= _PATCHES_PER_FOLD:
            self._fold(rebalance=rebalance)

    def truncate(self) -> None:
        self._commit(self._current(), folders={}, last_written={}, patches=[])

    def compact(self) -> None:
        """Compact the small files left by appends and patches. Table contents and ``last_written`` are unchanged."""
        self._fold(
            partition
            for partition, folders in self._current().folders.items()
            if len(folders) > 1
        )

    def obsolete_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes. They can be deleted once no job is using the table."""
        commit = self._current()
        referenced = set(
            chain.from_iterable(
                map(
                    _flatten_paths,
                    [commit.folders, commit.last_written, *commit.patches],
                )
            )
        )
        data_root = self.location / "data"
        all_folders = (
            folder
            for write_id in data_root.children()
            for (folder,) in self._list(write_id).values()
        )
        return sorted(
            (self.location / folder).path
            for folder in all_folders
            if folder not in referenced
        )

    def _current(self) -> _Commit:
        while (
            next_commit_path := _get_commit_path(self.location, self._known.version + 1)
        ).exists():
            self._known = _Commit(**next_commit_path.read_json())
        return self._known

    def _fold(
        self, extra_partitions: Iterable[str] = (), *, rebalance: bool = True
    ) -> None:
        """Compact the patched partitions and ``extra_partitions`` into one folder each."""
        base = self._current()
        if partitions := set(chain(extra_partitions, *base.patches)):
            unchanged_folders = _select_partitions(
                base.folders, base.folders.keys() - partitions
            )
            new_folders = self._write(self._patched(base, partitions), rebalance)
            self._commit(base, folders=unchanged_folders | new_folders, patches=[])

    def _patched(self, commit: _Commit, partitions: Collection[str]) -> DataFrame:
        """Read ``partitions`` with patches applied, keeping the most recently written rows for each key."""
        base_df = self._scan(_select_partitions(commit.folders, partitions))
        patches = filter(
            None, (_select_partitions(patch, partitions) for patch in commit.patches)
        )
        patch_dfs = [
            self._scan(patch).withColumn("_layer", F.lit(index))
            for index, patch in enumerate(patches)
        ]
        if not patch_dfs:
            return base_df
        changes_df = reduce(DataFrame.union, patch_dfs)
        keys = commit.patch_keys
        latest_df = changes_df.groupBy(*keys).agg(F.max("_layer").alias("_newest"))
        if len(patch_dfs) > 1:
            changes_df = changes_df.join(latest_df, keys, "left").filter(
                "_newest IS NULL OR _layer = _newest"
            )
        return (
            base_df.join(latest_df, keys, "left_anti")
            .select(*base_df.columns)
            .union(changes_df.select(*base_df.columns))
        )

    def _commit(self, base: _Commit, batch: Batch | None = None, **changes) -> None:
        batches = base.batches | ({batch.writer: batch.number} if batch else {})
        commit = replace(base, version=base.version + 1, batches=batches, **changes)
        _get_commit_path(self.location, commit.version).create_json(asdict(commit))
        self._known = commit

    def _partition_sql(self) -> str:
        return f"coalesce(bigint({self.partition_by}), 0) AS {_PARTITION}"

    def _partitions_of(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the distinct partitions for the keys in ``df``. Fails fast if the keys alone don't determine them."""
        keys_df = df.select(*keys)
        try:
            return keys_df.selectExpr(self._partition_sql()).distinct()
        except AnalysisException as error:
            raise ValueError(
                f"The keys {list(keys)} don't determine the partition, {self.partition_by}"
            ) from error

    def _write(self, df: DataFrame, rebalance: bool) -> PartitionFolders:
        write_id = uuid.uuid4().hex
        output_df = df.to(self.schema).selectExpr("*", self._partition_sql())
        if rebalance:
            output_df = output_df.hint("rebalance", _PARTITION)
        output_df.write.partitionBy(_PARTITION).parquet(
            (self.location / "data" / write_id).path
        )
        return self._list(write_id)

    def _list(self, write_id: str) -> PartitionFolders:
        names = (self.location / "data" / write_id).children()
        prefix = f"{_PARTITION}="
        return {
            name.removeprefix(prefix): [f"data/{write_id}/{name}"]
            for name in names
            if name.startswith(prefix)
        }

    def _scan(self, folders: PartitionFolders) -> DataFrame:
        spark = self.location.spark
        paths = [(self.location / folder).path for folder in _flatten_paths(folders)]
        if not paths:
            return spark.range(0).select(
                *(F.lit(None).cast(col.dataType).alias(col.name) for col in self.schema)
            )
        return spark.read.schema(self.schema).parquet(*paths)


def _get_commit_path(table_location: Location, version: int) -> Location:
    return table_location / "commits" / f"{version:010d}.json"


def _flatten_paths(folders: PartitionFolders) -> Iterable[str]:
    return chain.from_iterable(folders.values())


def _select_partitions(
    folders: PartitionFolders, partitions: Iterable[str]
) -> PartitionFolders:
    return {
        partition: folders[partition]
        for partition in partitions
        if partition in folders
    }
