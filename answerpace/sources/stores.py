"""Parquet tables with atomic commits on a plain file system.

Data is never overwritten or deleted. Every write goes to a new folder and is committed by a marker
file, so readers see either the previous state or the new one, even if the writer fails midway.
Concurrent writers to the same table are not supported.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.joins import skewed_join
from answerpace.operators.rows import latest_per_key
from answerpace.sources import files

# A DataFrame to write, or a callback that places complete Parquet files at the given new path.
Content = DataFrame | Callable[[str], None]


def _read_folders(
    spark: SparkSession, schema: str | None, folders: Sequence[str]
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)


class OutputStore:
    """Named Parquet outputs under one folder, tracked by commit markers.

    If a DDL ``schema`` is given, it is applied on read, and reading no outputs returns an empty
    DataFrame.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._path = path
        self._schema = schema

    def _attempts(self) -> dict[str, str]:
        attempts = files.list_names(self._spark, f"{self._path}/_complete")
        return {attempt.rpartition(".")[0]: attempt for attempt in attempts}

    def completed(self) -> list[str]:
        """Return the sorted names of the committed outputs."""
        return sorted(self._attempts())

    def folders(self, *names: str) -> list[str]:
        """Return the paths of the given outputs, which must all be committed."""
        attempts = self._attempts()
        if missing := [name for name in names if name not in attempts]:
            raise FileNotFoundError(f"no complete output {missing} in {self._path}")
        return [f"{self._path}/{attempts[name]}" for name in names]

    def entries(self, name: str) -> list[str]:
        """List the file and partition folder names of a committed output."""
        return files.list_names(self._spark, *self.folders(name))

    def write(
        self, name: str, content: Content, partition_by: str | None = None
    ) -> None:
        """Write ``content`` as ``name``, unless that output is already committed."""
        if name in self._attempts():
            return
        attempt = f"{name}.{uuid.uuid4().hex[:12]}"
        if isinstance(content, DataFrame):
            content.write.parquet(f"{self._path}/{attempt}", partitionBy=partition_by)
        else:
            files.make_folder(self._spark, self._path)
            content(f"{self._path}/{attempt}")
        files.touch(self._spark, f"{self._path}/_complete/{attempt}")

    def read(self, *names: str) -> DataFrame:
        """Read committed outputs that share a schema into one DataFrame."""
        if not (names or self._schema):
            raise FileNotFoundError(f"no output of {self._path} is named")
        return _read_folders(self._spark, self._schema, self.folders(*names))


class VersionedTable:
    """A table stored as numbered versions, either full snapshots or appended batches.

    Versions are sharded into subfolders of ``SHELF_SIZE`` consecutive versions. Reads and writes
    list only the shards they need, so a stream avoids listing its full history in every batch.
    """

    SHELF_SIZE = 500

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._path = path
        self._schema = schema

    def _shelf(self, shard: int) -> OutputStore:
        # Shard 0 is stored in the table's root folder.
        return OutputStore(
            self._spark, f"{self._path}/shelves/{shard}" if shard else self._path
        )

    def _newest_first(self, after: int, up_to: float) -> Iterator[int]:
        shards = [0, *map(int, files.list_names(self._spark, f"{self._path}/shelves"))]
        for shard in sorted(shards, reverse=True):
            if shard * self.SHELF_SIZE <= up_to and after // self.SHELF_SIZE <= shard:
                committed = map(int, reversed(self._shelf(shard).completed()))
                yield from (
                    version for version in committed if after < version <= up_to
                )

    def versions(self, after: int = -1, up_to: float = math.inf) -> list[int]:
        """Return the committed versions in ``(after, up_to]``, oldest first. Defaults to all."""
        return sorted(self._newest_first(after, up_to))

    def latest(self, up_to: float = math.inf) -> int:
        """Return the latest committed version at or before ``up_to``, or -1 if there is none."""
        return next(self._newest_first(-1, up_to), -1)

    def write(self, content: Content, version: int | None = None) -> None:
        """Write the given or next version. Existing ones are skipped, so replays are idempotent."""
        if version is None:
            version = self.latest() + 1
        self._shelf(version // self.SHELF_SIZE).write(f"{version:010d}", content)

    def read(self, *versions: int) -> DataFrame:
        """Read the given versions into one DataFrame."""
        if not (versions or self._schema):
            raise FileNotFoundError(f"no complete version in {self._path}")
        folders = []
        for shard, shard_versions in groupby(
            versions, lambda version: version // self.SHELF_SIZE
        ):
            folders += self._shelf(shard).folders(
                *(f"{v:010d}" for v in shard_versions)
            )
        return _read_folders(self._spark, self._schema, folders)

    def read_latest(self, up_to: float = math.inf) -> DataFrame:
        """Read the latest snapshot, optionally as of version ``up_to``."""
        return self.read(*islice(self._newest_first(-1, up_to), 1))

    def read_before(self, version: int) -> DataFrame:
        """Read the latest snapshot before ``version``."""
        return self.read_latest(version - 1)

    def read_all(self) -> DataFrame:
        """Read all committed versions."""
        return self.read(*self.versions())


class PartitionedTable:
    """A table partitioned by a date or numeric column and updated by replacing whole partitions.

    A load writes only the partitions it replaces, and readers take each partition from the latest
    load that contains it. Unlike a dynamic partition overwrite, a load is atomic.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self._loads = OutputStore(spark, path, schema)
        self._column = partition_column

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._loads.completed())

    def replace_partitions(self, df: DataFrame) -> None:
        """Add or replace the partitions present in ``df``."""
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rebalanced = df.hint("rebalance", self._column)
        load_id = max(map(int, self._loads.completed()), default=-1) + 1
        self._loads.write(f"{load_id:010d}", rebalanced, self._column)

    def read(self) -> DataFrame:
        """Read the current rows. Superseded partitions are pruned from the scan."""
        prefix = f"{self._column}="
        load_by_partition = {
            entry.removeprefix(prefix): load_id
            for load_id in self._loads.completed()
            for entry in self._loads.entries(load_id)
            if entry.startswith(prefix)
        }
        table = self._loads.read()
        for load_id in sorted(set(load_by_partition.values())):
            partitions = [
                value
                for value, latest in load_by_partition.items()
                if latest == load_id
            ]
            is_current = F.col(self._column).cast("string").isin(partitions)
            table = table.unionByName(self._loads.read(load_id).filter(is_current))
        return table


class UpsertTable:
    """A keyed merge-on-read table whose write cost scales with the number of changed rows.

    A batch writes only its own rows, and readers take the latest row for each key. The table is
    compacted every ``compact_every`` batches, which bounds the number of batches a reader merges.
    Files are sorted by key, so key filters can skip most of the data.
    """

    REMOVED = "_removed"
    _BATCH = "_batch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        stored_schema = f"{schema}, {self.REMOVED} boolean, {self._BATCH} bigint"
        self._keys = list(keys)
        self._compact_every = compact_every
        self._batches = VersionedTable(spark, f"{path}/batches", stored_schema)
        self._compacted = VersionedTable(spark, f"{path}/compacted", stored_schema)

    def batches(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        return self._batches.versions()

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._batches.latest()

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key. Idempotent for a given ``batch_id``.

        Rows whose optional :attr:`REMOVED` column is true are tombstones that delete their key.
        """
        removed = F.col(self.REMOVED) if self.REMOVED in df.columns else F.lit(False)
        changes = df.withColumns(
            {self.REMOVED: removed, self._BATCH: F.lit(batch_id).cast("long")}
        )
        self._batches.write(changes.sortWithinPartitions(*self._keys), batch_id)
        if batch_id - max(self._compacted.latest(), 0) >= self._compact_every:
            snapshot = self._merged(self._rows(batch_id)).sortWithinPartitions(
                *self._keys
            )
            self._compacted.write(snapshot, batch_id)

    def read(
        self,
        as_of: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table as of batch ``as_of``, which defaults to the latest.

        Both filters are applied before the batches are merged. ``matching`` holds values of one or
        more key columns to semi-join on. ``where`` is pushed down to the Parquet scan; once a row
        satisfies it, all later rows with the same key must satisfy it too.
        """
        df = self._rows(self.last_batch() if as_of is None else as_of)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = skewed_join(df, matching, matching.columns, "left_semi")
        return self._merged(df).drop(self.REMOVED, self._BATCH)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows inserted or updated by one batch."""
        return (
            self._batches.read(batch)
            .filter(~F.col(self.REMOVED))
            .drop(self.REMOVED, self._BATCH)
        )

    def _rows(self, as_of: int) -> DataFrame:
        base_version = self._compacted.latest(as_of)
        df = self._batches.read(*self._batches.versions(base_version, as_of))
        return (
            df.unionByName(self._compacted.read(base_version))
            if base_version >= 0
            else df
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._BATCH).filter(~F.col(self.REMOVED))
