"""Versioned Parquet tables that support idempotent upserts and stay readable during writes.

Each change is written to a new version folder and committed by writing a manifest into it last.
The latest manifest lists the folders that make up the table. Nothing is ever overwritten, so this
is as safe on an object store as on HDFS. A table supports one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexitally.sources.filesystem import FileStore, escape_glob

Combine = Callable[[DataFrame], DataFrame]

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"
_MANIFEST_NAME = "_manifest.json"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for a table version: its data folders and the last applied change ID and micro-batch."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    change_id: str | None = None
    stream_id: str | None = None
    batch_id: int = -1
    rebuilds: int = 0


class StoredTable:
    """A versioned table where each write replaces the entire contents."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._store = FileStore(spark)
        self._superseded: list[str] = []

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the stream that writes to this table, colocated so the two stay together."""
        return f"{self.path}/_checkpoint"

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit."""
        return self._scan(self._current().folders)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(self._current(), df, kept=[])

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders from older versions, for a retention job to delete."""
        manifest = self._current()
        older = [
            name
            for name in self._store.folder_names(self.path, "v*")
            if name < _format_version(manifest.version)
        ]
        return [
            f"{self.path}/{name}"
            for name in sorted(older)
            if name not in manifest.folders
        ]

    def _commit(self, previous: _Manifest, df: DataFrame, kept: list[str]) -> None:
        version = previous.version + 1
        folder = self._store.new_folder(self.path, _format_version(version))
        df.to(self._schema).write.mode("append").parquet(folder)
        manifest = replace(
            previous, version=version, folders=[*kept, folder.rpartition("/")[2]]
        )
        self._store.write_small_file(
            f"{folder}/{_MANIFEST_NAME}", json.dumps(asdict(manifest))
        )
        if not kept:
            # Readers may still be using the version just replaced, so only delete the one before it.
            for name in self._superseded:
                self._store.discard(f"{self.path}/{name}")
            self._superseded = previous.folders

    def _current(self) -> _Manifest:
        for name in sorted(self._store.folder_names(self.path, "v*"), reverse=True):
            path = f"{self.path}/{name}/{_MANIFEST_NAME}"
            if self._store.exists(path):
                return _Manifest(**json.loads(self._store.read_small_file(path)))
        return _Manifest()

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *[escape_glob(f"{self.path}/{name}") for name in folders]
        )


class CountTable(StoredTable):
    """A table of mergeable aggregates, with one row per key.

    ``combine`` aggregates rows to one per key. An upsert normally writes a delta with only the changed
    keys, which is merged with the stored values on read. Once ``max_deltas`` deltas have accumulated,
    the next upsert compacts the table; with 0, every upsert does.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Combine,
        *,
        max_deltas: int = 8,
    ):
        super().__init__(spark, path, schema)
        self._combine = combine
        self._max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Read the current snapshot, merging any deltas into one row per key."""
        folders = self._current().folders
        return (
            self._combine(self._scan(folders))
            if len(folders) > 1
            else self._scan(folders)
        )

    def upsert(self, changes: DataFrame, change_id: str) -> bool:
        """Insert new keys and update existing ones. Skip and return False if ``change_id`` was already applied."""
        manifest = self._current()
        if change_id == manifest.change_id or self._store.exists(
            self._receipt(manifest, change_id)
        ):
            return False
        if manifest.change_id is not None:
            # The manifest only records the last change ID, so write a marker for that ID before replacing it.
            self._store.ensure_folder(self._receipt(manifest, manifest.change_id))
        self._merge(replace(manifest, change_id=change_id), changes)
        return True

    def upsert_batch(self, changes: DataFrame, batch_id: int, stream_id: str) -> None:
        """Upsert a micro-batch idempotently. Batch IDs are sequential, so only the last one needs to be stored.

        A stream with a new checkpoint reprocesses all input, so its first batch rebuilds the table from scratch.
        A replay of the last batch is skipped; any other out-of-sequence batch raises ``ValueError``.
        """
        manifest = self._current()
        if manifest.stream_id not in (None, stream_id):
            manifest = _Manifest(manifest.version, rebuilds=manifest.rebuilds + 1)
        if batch_id == manifest.batch_id + 1:
            self._merge(
                replace(manifest, stream_id=stream_id, batch_id=batch_id), changes
            )
        elif batch_id != manifest.batch_id:
            raise ValueError(
                f"{self.path} does not fit batch {batch_id} of this stream; clear its checkpoint"
            )

    def _merge(self, manifest: _Manifest, changes: DataFrame) -> None:
        delta = self._combine(changes)
        if len(manifest.folders) > self._max_deltas:
            self._commit(
                manifest,
                self._combine(delta.unionByName(self._scan(manifest.folders))),
                kept=[],
            )
        else:
            self._commit(manifest, delta, kept=manifest.folders)

    def _receipt(self, manifest: _Manifest, change_id: str) -> str:
        return f"{self.path}/_applied/{manifest.rebuilds}/change-{quote(change_id, safe='')}"


def combine_by(keys: Sequence[str], **measures: Callable[[Column], Column]) -> Combine:
    """Build a ``combine`` function that groups by ``keys`` and applies each named column's aggregate function."""
    return lambda df: df.groupBy(*keys).agg(
        *[agg_fn(F.col(name)).alias(name) for name, agg_fn in measures.items()]
    )


def open_word_counts(
    spark: SparkSession, path: str, *, max_deltas: int = 8
) -> CountTable:
    """Open a table of ``word`` and ``count``. Words whose count drops to zero are deleted."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") != 0)
        )

    return CountTable(spark, path, WORD_COUNT_SCHEMA, sum_counts, max_deltas=max_deltas)


def _format_version(version: int) -> str:
    return f"v{version:012d}"
