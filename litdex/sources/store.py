"""A versioned output store with atomic multi-table commits.

A job writes plain Parquet or text to new ``<table>/commit=<number>-<id>`` folders and then publishes
a small JSON manifest listing the active folders. Readers use the latest manifest, so a job that
fails midway leaves the previous output intact. Data is never deleted or overwritten.
A store supports only one writing job at a time.
"""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from litdex.operators.barriers import estimate_sort_partitions
from litdex.settings import BUCKET_BYTES
from litdex.sources.files import FileSystemPath
from litdex.sources.pruning import (
    BUCKET_COLUMN,
    ScanFilter,
    compute_bucket,
    build_pruning_filter,
)

_COMMIT_COLUMN = "commit"
_TOMBSTONE_COLUMN = "is_tombstone"
_MAX_BUCKETS = 16_384

# Size-tiered compaction: above this folder count, an update merges a table's newest folders, going back while
# each is at most _TIER_RATIO times the total size of the newer ones. This keeps write amplification logarithmic.
_MAX_FOLDERS = 4
_TIER_RATIO = 4

# Append-only tables are compacted only to avoid small files, so folders above this size are skipped.
_COMPACTED_BYTES = 1 << 30


class OutputNotFoundError(FileNotFoundError):
    """Raised when the requested output has not been published by a previous run."""


@dataclass(frozen=True)
class Table:
    """The name and physical layout of a stored table.

    Without a ``key``, writes append. With one, writes are upserts that replace all existing rows with
    a matching key, so update cost scales with the size of the change rather than the table. ``bucket_by``
    lists the lookup columns, a subset of the key if there is one; large tables are hash-partitioned on them.
    A ``dense`` table has a high row count for its size, so its rows are counted and sorted in bounded partitions.
    """

    name: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    dense: bool = False

    @classmethod
    def keyed(cls, name: str, lookup_column: str, *other_key_columns: str) -> "Table":
        """Define a keyed table that is bucketed and sorted by its first key column."""
        return cls(
            name,
            key=(lookup_column, *other_key_columns),
            sort_by=(lookup_column,),
            bucket_by=(lookup_column,),
        )


@dataclass
class Snapshot:
    """The state of a store as of a given commit; version 0 is the empty store.

    ``parts`` maps each output name to its ``folders`` and, for tables, the ``schema``, ``layout`` and
    ``bucket_counts`` in use. ``notes`` holds small metadata values for the tables, such as row counts.
    """

    spark: SparkSession
    path: str
    version: int = 0
    parts: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    _scans: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.parts

    def note(self, name: str) -> Any:
        """Return the metadata value ``name``, raising ``OutputNotFoundError`` if it has not been saved."""
        if name not in self.notes:
            raise OutputNotFoundError(f"No '{name}' has been saved at {self.path}.")
        return self.notes[name]

    def folder(self, name: str) -> str:
        """Return the latest folder written for the output ``name``, such as a text export or a model."""
        return f"{self.path}/{self._part(name)['folders'][-1]}"

    def read(self, table: Table, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, pruned to the buckets of the ``bucket_by`` values in ``lookup_keys`` if given."""
        part, scan_filter = self._part(table.name), None
        if lookup_keys is not None and (
            table.partition_by or max(part["bucket_counts"]) > 1
        ):
            schema = StructType.fromJson(part["schema"])
            pruning_columns = [
                *table.bucket_by,
                *(name for name in table.partition_by if name in lookup_keys.columns),
            ]
            keys = lookup_keys.select(
                *(col(name).cast(schema[name].dataType) for name in pruning_columns)
            )
            scan_filter = build_pruning_filter(
                keys, table.bucket_by, part["bucket_counts"]
            )
        return self._live(table, self._newest(table, part["folders"], scan_filter))

    def _part(self, name: str) -> dict[str, Any]:
        if name not in self.parts:
            raise OutputNotFoundError(f"No '{name}' has been saved at {self.path}.")
        return self.parts[name]

    def _scan(
        self, table: Table, folders: list[str], scan_filter: ScanFilter | None = None
    ) -> DataFrame:
        # Reuse scans, since listing many buckets is slow and folders are immutable.
        if (cache_key := tuple(folders)) not in self._scans:
            schema = StructType.fromJson(self.parts[table.name]["schema"]).add(
                _COMMIT_COLUMN, "string"
            )
            if table.key:
                schema.add(_TOMBSTONE_COLUMN, "boolean")
            if table.bucket_by:
                schema.add(BUCKET_COLUMN, "integer")
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.path}/{table.name}"
            )
            self._scans[cache_key] = reader.parquet(
                *(f"{self.path}/{folder}" for folder in folders)
            )
        return (
            self._scans[cache_key]
            if scan_filter is None
            else scan_filter(self._scans[cache_key])
        )

    def _newest(
        self, table: Table, folders: list[str], scan_filter: ScanFilter | None = None
    ) -> DataFrame:
        """Return the rows and tombstones in ``folders``, keeping only the latest commit per key for keyed tables."""
        df = self._scan(table, folders, scan_filter)
        if table.key and len(folders) > 1:
            latest_commits = (
                self._scan(table, folders[1:], scan_filter)
                .groupBy(*table.key)
                .agg(F.max(_COMMIT_COLUMN).alias("newest"))
            )
            df = df.join(latest_commits, list(table.key), "left")
            df = df.where(col(_COMMIT_COLUMN) == coalesce("newest", _COMMIT_COLUMN))
        return df.drop("newest", _COMMIT_COLUMN)

    def _live(self, table: Table, df: DataFrame) -> DataFrame:
        if table.key:
            df = df.where(isnull(_TOMBSTONE_COLUMN))
        return df.select(
            *(column["name"] for column in self.parts[table.name]["schema"]["fields"])
        )


class Commit(Snapshot):
    """A pending snapshot. It can read its own writes, which become visible to other readers once published."""

    def new_folder(self, name: str) -> str:
        """Register and return a unique folder path for output that the caller writes directly."""
        folder = f"{name}/{_format_folder_prefix(self.version)}-{uuid4().hex[:8]}"
        self.parts.setdefault(name, {"folders": []})["folders"].append(folder)
        return f"{self.path}/{folder}"

    def drop(self, table: Table) -> None:
        """Drop the table from this commit so that the next write recreates it."""
        self.parts.pop(table.name, None)

    def write(
        self, table: Table, df: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Append or upsert ``df`` and return a scan of only the newly written rows.

        Existing rows for the keys in ``clear`` are deleted even if ``df`` has no replacements for them.
        """
        schema = df.schema.jsonValue()
        # Estimate the initial write's size from its inputs. Later writes are split into buckets during compaction.
        n_bytes = (
            _estimate_input_bytes(df) if table.bucket_by and not self.has(table) else 0
        )
        if clear is not None:
            tombstones = clear.select(*table.key, lit(True).alias(_TOMBSTONE_COLUMN))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._write_folder(table, df, n_bytes)
        part = self.parts[table.name]
        part.update(schema=schema, layout=asdict(table))
        return self._live(table, self._scan(table, part["folders"][-1:]))

    def write_counting(
        self, table: Table, df: DataFrame, counter_name: str
    ) -> DataFrame:
        """Call ``write`` and add the number of rows written to ``notes[counter_name]``."""
        observation = Observation()
        written_df = self.write(
            table, df.observe(observation, count("*").alias("n_rows"))
        )
        # An observation upstream of the bucketing shuffle would double-count retried tasks.
        is_shuffled = max(self.parts[table.name].get("bucket_counts", [1])) > 1
        self.notes[counter_name] = self.notes.get(counter_name, 0) + (
            written_df.count() if is_shuffled else observation.get["n_rows"]
        )
        return written_df

    def merge_folders(self, *, entirely: bool) -> None:
        """Compact every table fully if ``entirely``, otherwise only the newest tier of tables with too many folders."""
        for part in self.parts.values():
            if "layout" in part and len(part["folders"]) > (
                1 if entirely else _MAX_FOLDERS
            ):
                table = Table(**part["layout"])
                folders = part["folders"]
                n_merged, n_bytes = self._newest_tier(table, entirely)
                if n_merged > 1:
                    df = self._newest(table, folders[-n_merged:])
                    df = self._live(table, df) if n_merged == len(folders) else df
                    del folders[-n_merged:]
                    self._write_folder(
                        table,
                        df.coalesce(n_bytes // BUCKET_BYTES.of(self.spark) + 1),
                        n_bytes,
                    )

    def _newest_tier(self, table: Table, entirely: bool) -> tuple[int, int]:
        """Return the count and total bytes of the newest folders eligible for compaction."""
        n_folders = n_bytes = 0
        for folder in reversed(self.parts[table.name]["folders"]):
            size = FileSystemPath(self.spark, f"{self.path}/{folder}").total_bytes()
            is_compacted = size > _COMPACTED_BYTES and not table.key
            if not entirely and (
                is_compacted or (n_folders and size > _TIER_RATIO * n_bytes)
            ):
                break
            n_folders, n_bytes = n_folders + 1, n_bytes + size
        return n_folders, n_bytes

    def _write_folder(self, table: Table, df: DataFrame, n_bytes: int) -> None:
        path = self.new_folder(table.name)
        partition_columns = list(table.partition_by)
        n_buckets = 1
        if table.bucket_by:
            n_buckets = min(
                2
                ** math.ceil(math.log2(max(n_bytes / BUCKET_BYTES.of(self.spark), 1))),
                _MAX_BUCKETS,
            )
            part = self.parts[table.name]
            part["bucket_counts"] = sorted({n_buckets, *part.get("bucket_counts", ())})
            partition_columns.append(BUCKET_COLUMN)
            df = df.withColumn(
                BUCKET_COLUMN, compute_bucket(table.bucket_by, n_buckets)
            )
        if table.dense and (n_tasks := estimate_sort_partitions(df)) > 1:
            # Hashing the full row spreads a hot key across all files in its bucket, avoiding write and read skew.
            bucket_columns = [BUCKET_COLUMN] if n_buckets > 1 else []
            df = df.repartitionByRange(n_tasks, *bucket_columns, xxhash64(*df.columns))
        elif n_buckets > 1:
            # Unlike repartition, rebalance lets Spark split a skewed bucket across several tasks.
            df = df.hint("rebalance", *partition_columns)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sort_by)
        df.write.parquet(path, partitionBy=partition_columns)


@dataclass(frozen=True)
class Store:
    """The versioned output location of a job."""

    spark: SparkSession
    path: str

    def head(self) -> Snapshot:
        """Return the latest published snapshot."""
        # Versions are consecutive, so exponential search finds the latest without listing all manifests.
        version, step = 0, 1
        while step:
            is_published = FileSystemPath(
                self.spark, self._manifest(version + step)
            ).exists()
            version, step = (
                (version + step, 2 * step) if is_published else (version, step // 2)
            )
        manifest = (
            json.loads(FileSystemPath(self.spark, self._manifest(version)).read_text())
            if version
            else {}
        )
        return Snapshot(self.spark, self.path, **manifest)

    @contextmanager
    def replace(self) -> Iterator[Commit]:
        """Open an empty commit that replaces all previous output if the block succeeds."""
        commit = Commit(self.spark, self.path, self.head().version + 1)
        yield commit
        self._publish(commit)

    @contextmanager
    def update(self) -> Iterator[Commit]:
        """Open a commit based on the latest snapshot and publish it if the block succeeds."""
        head = self.head()
        commit = Commit(self.spark, self.path, head.version + 1, head.parts, head.notes)
        yield commit
        commit.merge_folders(entirely=False)
        self._publish(commit)

    def compact(self) -> None:
        """Compact each table that spans multiple folders into a single folder."""
        self._published_head()
        with self.update() as commit:
            commit.merge_folders(entirely=True)

    def status(self) -> dict[str, Any]:
        """Return the store's version, ``notes``, ``current`` folders and ``superseded`` folders eligible for expiry."""
        head = self._published_head()
        current = [folder for part in head.parts.values() for folder in part["folders"]]
        # Skip folders with a later version, which may belong to a job that is still running.
        superseded = [
            f"{name}/{folder}"
            for name, path in FileSystemPath(self.spark, self.path).children().items()
            for folder in FileSystemPath(self.spark, path).children()
            if _format_folder_prefix(0)
            < folder
            < _format_folder_prefix(head.version + 1)
            and f"{name}/{folder}" not in current
        ]
        return {
            "version": head.version,
            "notes": head.notes,
            "current": current,
            "superseded": superseded,
        }

    def _published_head(self) -> Snapshot:
        head = self.head()
        if not head.version:
            raise OutputNotFoundError(f"Nothing has been saved at {self.path}.")
        return head

    def _publish(self, commit: Commit) -> None:
        temp_manifest = FileSystemPath(
            self.spark, f"{self.path}/_commits/{uuid4().hex}.draft"
        )
        temp_manifest.write_text(
            json.dumps(
                {
                    "version": commit.version,
                    "parts": commit.parts,
                    "notes": commit.notes,
                }
            )
        )
        temp_manifest.rename_to(self._manifest(commit.version))

    def _manifest(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


def find_export(spark: SparkSession, path: str, name: str) -> Snapshot | None:
    """Return the latest snapshot if it contains ``name``; ``path`` may be the store root or its ``name`` subfolder."""
    heads = (
        Store(spark, root).head()
        for root in (path, path.rstrip("/").removesuffix(f"/{name}"))
    )
    return next((head for head in heads if name in head.parts), None)


def _format_folder_prefix(version: int) -> str:
    return f"{_COMMIT_COLUMN}={version:010d}"


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest input relation in the plan of ``df``, ignoring those of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return max((size for size in sizes if size < 1 << 62), default=0)
