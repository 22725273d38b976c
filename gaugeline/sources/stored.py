"""Versioned Parquet tables with atomic replace, append and upsert operations."""

import json
import operator
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructType

from gaugeline.plans.ranking import top_k_rows_per_group
from gaugeline.sources import files

CompactFn = Callable[[DataFrame], DataFrame]

_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class _Commit:
    """One table version: its data folders, oldest first, and the metadata needed to read them."""

    version: int
    parent: int | None
    folders: list[str]
    key: list[str]
    partition_by: list[str]
    schema: dict
    notes: dict = field(default_factory=dict)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.coalesce(_TOMBSTONE_COLUMN, F.lit(False))).drop(
        _TOMBSTONE_COLUMN
    )


class StoredTable:
    """A versioned, single-writer table stored as Parquet folders under ``path``.

    Each write goes to a new folder and becomes visible once a small commit file references it.
    Nothing is overwritten or deleted, so a failed write leaves the table unchanged and concurrent
    readers are unaffected.

    A write may specify a ``version`` from a contiguous sequence, such as a micro-batch ID. The write
    is skipped if the table has already reached that version, which makes retries idempotent.
    Jobs whose inputs can arrive out of order track them in an upsert's ``notes`` instead.

    Appends and upserts write only the incoming rows. Once the table reaches ``max_folders``, the
    small, recent folders are compacted into one.
    """

    def __init__(self, spark: SparkSession, path: str, max_folders: int = 16):
        if max_folders < 3:
            raise ValueError(f"max_folders must be at least 3, not {max_folders!r}")
        self.spark = spark
        self.path = path
        self.max_folders = max_folders

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commit_file = files.last_matching_name(
            self.spark, f"{self.path}/commits", "*.json"
        )
        return None if commit_file is None else int(commit_file.removesuffix(".json"))

    def previous_version(self) -> int | None:
        """Return the latest commit's parent version, or None if it is the first commit."""
        return self._load().parent

    def has_version(self, version: int | None) -> bool:
        """Return True if ``version`` or a later one has been committed."""
        current_version = None if version is None else self.version()
        return current_version is not None and current_version >= version

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest commit."""
        return {} if self.version() is None else self._load().notes

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        commit = self._load(version)
        return _drop_tombstones(self._combine(commit, commit.folders))

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit, excluding tombstones."""
        commit = self._load()
        return _drop_tombstones(self._combine(commit, commit.folders[-1:]))

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table's contents with ``rows``."""
        if not self.has_version(version):
            self._commit(self._next(version, rows, [], list(partition_by)), rows)

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        condense: CompactFn | None = None,
    ) -> None:
        """Append ``rows``. If provided, ``condense`` reduces existing rows during compaction."""
        if not self.has_version(version):
            self._commit(
                self._on_top(self._next(version, rows, [], []), condense), rows
            )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        version: int | None = None,
        remove_where: Column | None = None,
        partition_by: Sequence[str] = (),
        notes: dict | None = None,
    ) -> None:
        """Upsert ``rows`` by ``key``. The input must have at most one row per key.

        Rows matching ``remove_where`` delete their key from the table instead. ``partition_by`` is
        fixed by the first write. ``notes`` are stored as JSON in the same commit.
        """
        if not self.has_version(version):
            changes = (
                rows
                if remove_where is None
                else rows.withColumn(_TOMBSTONE_COLUMN, remove_where)
            )
            pending = self._on_top(
                self._next(version, rows, list(key), list(partition_by))
            )
            self._commit(replace(pending, notes=notes or {}), changes)

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the last two versions, including those from failed writes.

        Delete them only while no job is running.
        """
        latest_commit = self._load()
        referenced = {*latest_commit.folders, *self._load(latest_commit.parent).folders}
        names = files.list_matching_names(self.spark, f"{self.path}/data", "*")
        return [self._data_path(name) for name in names if name not in referenced]

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:020d}.json"

    def _load(self, version: int | None = None) -> _Commit:
        version = self.version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return _Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def _next(
        self,
        version: int | None,
        rows: DataFrame,
        key: list[str],
        partition_by: list[str],
    ) -> _Commit:
        """Create the next pending commit, with no data folders yet."""
        parent_version = self.version()
        if version is None:
            version = 0 if parent_version is None else parent_version + 1
        return _Commit(
            version, parent_version, [], key, partition_by, rows.schema.jsonValue()
        )

    def _on_top(self, pending: _Commit, condense: CompactFn | None = None) -> _Commit:
        """Validate the schema and key against the parent commit and inherit its folders, compacting if needed."""
        if pending.parent is None:
            return pending
        parent = self._load(pending.parent)
        old_schema, new_schema = (
            StructType.fromJson(commit.schema).simpleString()
            for commit in (parent, pending)
        )
        if old_schema != new_schema:
            raise ValueError(f"{self.path} holds {old_schema}, not {new_schema}")
        if parent.key not in ([], pending.key):
            raise ValueError(f"{self.path} is keyed by {parent.key}, not {pending.key}")
        folders = (
            parent.folders
            if len(parent.folders) < self.max_folders
            else self._rewrite_recent(parent, condense)
        )
        return replace(pending, folders=folders, partition_by=parent.partition_by)

    def _rewrite_recent(self, commit: _Commit, condense: CompactFn | None) -> list[str]:
        """Compact recent folders, starting at the oldest that is no larger than all newer folders combined.

        This avoids rewriting a large, old folder until an equal amount of new data has accumulated.
        """
        sizes = [
            files.size_in_bytes(self.spark, self._data_path(folder))
            for folder in commit.folders
        ]
        candidate_starts = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = min(next(candidate_starts, len(sizes)), len(sizes) - 2)
        rows = self._combine(commit, commit.folders[start:])
        if start == 0 or not commit.key:
            rows = _drop_tombstones(rows)
        return [
            *commit.folders[:start],
            self._write(condense(rows) if condense else rows, commit),
        ]

    def _write(self, rows: DataFrame, commit: _Commit) -> str:
        folder = uuid.uuid4().hex
        rows.write.partitionBy(*commit.partition_by).parquet(self._data_path(folder))
        return folder

    def _commit(self, pending: _Commit, rows: DataFrame) -> None:
        commit = replace(
            pending, folders=[*pending.folders, self._write(rows, pending)]
        )
        files.publish_text(
            self.spark, self._commit_path(commit.version), json.dumps(asdict(commit))
        )

    def _may_be_changed(self, commit: _Commit, folders: list[str]) -> Column:
        """Build a partition pruning predicate that is false only for partitions absent from all ``folders``."""
        schema = StructType.fromJson(commit.schema)
        conditions = [F.lit(True)]
        for depth, name in enumerate(commit.partition_by):
            if name in commit.key and isinstance(schema[name].dataType, IntegralType):
                pattern = f"{{{','.join(folders)}}}/{'*/' * depth}{name}=*[0-9]"
                partitions = files.list_matching_names(
                    self.spark, f"{self.path}/data", pattern
                )
                conditions.append(
                    F.isnull(name)
                    | F.col(name).isin({int(part.split("=")[1]) for part in partitions})
                )
        return reduce(operator.and_, conditions)

    def _combine(self, commit: _Commit, folders: list[str]) -> DataFrame:
        """Read and merge ``folders``, keeping the latest row per key in keyed tables. Tombstones are retained."""
        schema = StructType.fromJson(commit.schema).add(
            _TOMBSTONE_COLUMN, BooleanType()
        )
        reader = self.spark.read.schema(schema)
        base, *deltas = (
            reader.parquet(self._data_path(folder)).select(*schema.names)
            for folder in folders
        )
        if not (commit.key and deltas):
            return reduce(DataFrame.unionByName, deltas, base)
        deltas_with_age = (
            delta.withColumn("_age", F.lit(age))
            for age, delta in enumerate(reversed(deltas))
        )
        changes = reduce(DataFrame.unionByName, deltas_with_age)
        # The base is usually much larger than the changes, so join only its affected partitions.
        # An anti join can avoid shuffling even those.
        is_affected = self._may_be_changed(commit, folders[1:])
        join_cond = [base[name].eqNullSafe(changes[name]) for name in commit.key]
        unchanged = (
            base.filter(is_affected)
            .join(changes, join_cond, "left_anti")
            .unionByName(base.filter(~is_affected))
        )
        if len(deltas) > 1:
            changes = top_k_rows_per_group(
                changes, commit.key, ["_age"], k=1, name="_rank"
            )
        return unchanged.unionByName(changes.select(*base.columns))
