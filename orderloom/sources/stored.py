"""Tables that incremental and streaming jobs update in atomic batches."""

import json
import warnings
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.joins import null_safe_semi_join, null_safe_anti_join
from orderloom.operators.ranking import get_latest_per_group
from orderloom.sources import files
from orderloom.sources.workspace import materialize_with_metrics

# Data folders created by this process, keyed by application ID and name. Only these are deleted.
_owned_folders: dict[tuple[str, str], str] = {}


class Partitioning(NamedTuple):
    """A partition column name and the non-null date or numeric expression that computes it."""

    name: str
    value: Column


class Commit(NamedTuple):
    """A committed write and the resulting snapshot: each partition's folders, oldest first."""

    batch: str
    schema: dict
    key: list[str]
    partition: str | None
    folders: dict[str, list[str]]
    written: list[str]


class StoredTable:
    """A table with one Parquet folder per write and a log of numbered commit files (receipts).

    Each write saves its data to a new folder before committing, so a job that fails midway leaves
    the previous snapshot readable. Commits record their batch name. Writing an already committed
    batch is a no-op that returns False, which makes retries idempotent.

    Use `append` for tables without a key and `upsert` for keyed tables. With a `partition`, which
    the key must determine, a batch reads and rewrites only the partitions it affects. No step
    lists past batches. Only one job may write to a table at a time, and only `sweep` deletes files.
    """

    max_folders = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition = partition
        self._receipts = 0
        self._last: Commit | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest() is not None

    def batches(self) -> list[str]:
        """Return all committed batch names, oldest first. Intended for audits, not for jobs."""
        self._latest()
        return [
            batch
            for number in range(self._receipts)
            if (batch := self._receipt(number).batch)
        ]

    def last_batch(self) -> str:
        """Return the batch name of the latest commit, or '' if there is none."""
        return self._last.batch if self.exists() else ""

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return bool(batch) and self._receipt_of(batch) is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or selected partitions of it. Valid until the next `sweep`."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        folders, key = self._last.folders, self._last.key
        groups = [
            folders[name]
            for name in folders
            if partitions is None or name in partitions
        ]
        delta_folders = [folder for group in groups for folder in group[1:]]
        if not key or not delta_folders:
            return self._scan([folder for group in groups for folder in group])
        delta_df = self._scan(delta_folders).withColumn(
            "_layer", F.col("_metadata.file_path")
        )
        unchanged_df = null_safe_anti_join(
            self._scan([group[0] for group in groups]), delta_df, key
        )
        return unchanged_df.union(
            get_latest_per_group(delta_df, key, ["_layer"]).drop("_layer")
        )

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of `df` belong to."""
        return self.read(
            df.agg(self._partitions()).first()[0] if self.partition else None
        )

    def written_by(self, batch: str) -> DataFrame:
        """Read the rows written by a committed batch."""
        return self._scan(self._receipt_of(batch).written)

    def newer(self, df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
        """Return the latest row per key, if it is newer than the stored row by `version_cols`.

        The `replaced` struct contains that stored row, and is null for a new key.
        """
        incoming_df = get_latest_per_group(df, self.key, version_cols)
        incoming_df, metrics = materialize_with_metrics(
            incoming_df, at=self._partitions()
        )
        stored_df = self.read(metrics["at"]) if self.exists() else incoming_df.limit(0)
        matched_df = null_safe_semi_join(stored_df, incoming_df, self.key).select(
            *self.key,
            F.struct("*").alias("replaced"),
            F.struct(*version_cols).alias("_version"),
        )
        is_newer = F.col("_version").isNull() | (
            F.struct(*version_cols) > F.col("_version")
        )
        return (
            incoming_df.join(matched_df, self.key, "left")
            .filter(is_newer)
            .drop("_version")
        )

    def replace(self, df: DataFrame, batch: str = "") -> bool:
        """Overwrite the whole table with `df`."""
        return self._write(df, batch, {})

    def append(self, df: DataFrame, batch: str = "") -> bool:
        """Append rows, casting them to the table's schema."""
        if not self.exists():
            return self.replace(df, batch)
        typed_df = df.to(StructType.fromJson(self._last.schema))
        return self._write(typed_df, batch, self._folders_to_change())

    def upsert(self, df: DataFrame, batch: str = "") -> bool:
        """Insert or replace rows by key. `df` must have at most one row per key.

        Only the given rows are written, as a delta that `read` applies (merge-on-read).
        """
        self.compact()
        return self.append(df, batch)

    def accumulate(self, df: DataFrame, batch: str) -> bool:
        """Add the values of each non-key column in `df` to the stored totals for that key."""
        if self.has(batch):
            return False
        if self.exists():
            df, metrics = materialize_with_metrics(df, at=self._partitions())
            df = df.unionByName(
                null_safe_semi_join(self.read(metrics["at"]), df, self.key)
            )
        sums = [F.sum(name).alias(name) for name in df.columns if name not in self.key]
        return self.upsert(df.groupBy(self.key).agg(*sums), batch)

    def compact(self, keep: Column | None = None) -> None:
        """Compact each partition with over `max_folders` folders into one, filtered by `keep`."""
        folders = self._folders_to_change() if self.exists() else {}
        retained = {
            name: group
            for name, group in folders.items()
            if len(group) <= self.max_folders
        }
        if len(retained) < len(folders):
            df = self.read(folders.keys() - retained.keys())
            self._write(df if keep is None else df.filter(keep), "", retained)

    def obsolete_folders(self) -> list[str]:
        """Return the unreferenced folders left by superseded or uncommitted writes."""
        groups = self._last.folders.values() if self.exists() else []
        referenced = {folder.partition("/")[0] for group in groups for folder in group}
        existing = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in existing if name not in referenced
        ]

    def sweep(self) -> list[str]:
        """Delete the `obsolete_folders` that this application created, and return the others.

        The current snapshot is never modified, so it is safe to interrupt and retry at any point.
        """
        unowned_folders = []
        for folder in self.obsolete_folders():
            key = self.spark.sparkContext.applicationId, folder.rpartition("/")[2]
            if key in _owned_folders:
                files.delete_owned_folder(self.spark, _owned_folders[key])
                del _owned_folders[key]
            else:
                unowned_folders.append(folder)
        return unowned_folders

    def everything_stored(self) -> DataFrame:
        """Read all Parquet files under the table's folder, including obsolete ones."""
        reader = self.spark.read.schema(self.read().schema)
        return reader.parquet(
            self.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )

    def _folders_to_change(self) -> dict[str, list[str]]:
        if self._last.partition != (self.partition and self.partition.name):
            raise ValueError(
                f"the table at {self.path} is partitioned by {self._last.partition}"
            )
        return self._last.folders

    def _partitions(self) -> Column:
        return F.collect_set(
            self.partition.value.cast("string") if self.partition else F.lit("")
        )

    def _write(self, df: DataFrame, batch: str, retained: dict[str, list[str]]) -> bool:
        if self.has(batch):
            return False
        # Index the previous batch by name before this commit replaces it as the latest.
        if previous_batch := self.last_batch():
            files.make_folder(
                self.spark, f"{self._index(previous_batch)}/{self._receipts - 1}"
            )
        folder = f"{self._receipts:010d}-{uuid4().hex}"
        written = self._save(df, folder)
        folders = retained | {
            name: [*retained.get(name, []), new] for name, new in written.items()
        }
        schema = df.schema.toNullable().jsonValue()
        partition = self.partition and self.partition.name
        commit = Commit(
            batch, schema, self.key, partition, folders, list(written.values())
        )
        staging_path = f"{self.path}/data/{folder}/_receipt"
        files.write_text(self.spark, staging_path, json.dumps(commit._asdict()))
        files.rename(self.spark, staging_path, self._receipt_path(self._receipts))
        return True

    def _save(self, df: DataFrame, folder: str) -> dict[str, str]:
        path = f"{self.path}/data/{folder}"
        _owned_folders[self.spark.sparkContext.applicationId, folder] = path
        if not self.partition:
            df.write.parquet(path)
            return {"": folder}
        name, value = self.partition
        df.withColumn(name, value).hint("rebalance", name).write.parquet(
            path, partitionBy=name
        )
        parts = [
            part for part in files.list_names(self.spark, path) if part.startswith(name)
        ]
        return {part.removeprefix(f"{name}="): f"{folder}/{part}" for part in parts}

    def _latest(self) -> Commit | None:
        """Return the latest commit, using exponential search from the last known one."""
        known_count, step = self._receipts, 1
        while step:
            if files.exists(self.spark, self._receipt_path(self._receipts + step - 1)):
                self._receipts, step = self._receipts + step, step * 2
            else:
                step //= 2
        if self._receipts > known_count:
            self._last = self._receipt(self._receipts - 1)
        return self._last

    def _receipt_of(self, batch: str) -> Commit | None:
        if self.last_batch() == batch:
            return self._last
        commit_numbers = files.list_names(self.spark, self._index(batch))
        return self._receipt(int(commit_numbers[0])) if commit_numbers else None

    def _receipt(self, commit_number: int) -> Commit:
        return Commit(
            **json.loads(files.read_text(self.spark, self._receipt_path(commit_number)))
        )

    def _receipt_path(self, commit_number: int) -> str:
        return f"{self.path}/receipts/{commit_number:010d}"

    def _index(self, batch: str) -> str:
        return f"{self.path}/batches/{quote(batch, safe='')}"

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._last.schema))
        return reader.parquet(*[f"{self.path}/data/{folder}" for folder in folders])


@contextmanager
def swept(*tables: StoredTable) -> Iterator[None]:
    """Clean up the tables' obsolete folders on exit, even on failure, and warn if any remain."""
    try:
        yield
    finally:
        if unowned_folders := [folder for table in tables for folder in table.sweep()]:
            message = (
                "other runs left old data that no table reads; remove these folders"
            )
            warnings.warn(f"{message}: {', '.join(unowned_folders)}", stacklevel=3)
