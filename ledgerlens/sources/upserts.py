"""Merge-on-read Parquet upserts that shuffle only changed rows, regardless of history size."""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from ledgerlens.operators.skew import skew_lookup_join, apply_bloom_filter
from ledgerlens.sources.folders import create_marker, list_dir, locate, size_in_bytes
from ledgerlens.sources.sinks import materialize, create_empty_df

_FULL, _CHANGE = "full", "change"


class _Commit(NamedTuple):
    """A completed write that supersedes earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    kind: str
    label: str


class UpsertTable:
    """A single-writer table stored as an optional full snapshot plus subsequent deltas.

    Writes are atomic: each goes to a new directory and is committed by creating a marker file, so
    an interrupted job leaves the table unchanged. The marker includes a label that jobs use to skip
    completed loads. Data directories are hidden, so reading the path as plain Parquet fails instead
    of mixing versions.

    A writer deletes only its own directories, one compaction after they are superseded. Disabling
    ``keep_labels`` also deletes labeled markers, which suits streams that need only the last label.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 24,
        keep_labels: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.keep_labels = keep_labels
        self._own: set[_Commit] = set()

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [commit.label for commit in self._commits() if commit.label]

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. Duplicate and null keys are allowed."""
        self._write(self._commits(), df, _FULL, label, since=1)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, replacing all matching rows. Its keys must be unique and non-null."""
        commits = self._write(self._commits(), df, _CHANGE, label)
        if len(active_commits := _get_active_commits(commits)) > self.compact_after:
            self._expire(self._own - set(active_commits))
            to_compact = self._worth_merging(active_commits)
            self._write(
                commits,
                self._overlay(to_compact),
                to_compact[0].kind,
                since=to_compact[0].number,
            )

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read the current table, optionally restricted to the keys in ``touching``.

        ``touching`` should be materialized. Other keys are filtered at scan time, before shuffling.
        """
        active_commits = _get_active_commits(self._commits())
        if not active_commits:
            return create_empty_df(self.spark, self.schema)
        df = self._overlay(active_commits, touching)
        if touching is None:
            return df
        return skew_lookup_join(df, touching.select(*self.keys), self.keys, "left_semi")

    def merged_with(self, changes: DataFrame, **aggregates: Column) -> DataFrame:
        """Union the materialized ``changes`` with matching table rows and aggregate by key."""
        grouped = self.read(touching=changes).unionByName(changes).groupBy(*self.keys)
        return grouped.agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )

    def superseded_folders(self) -> list[str]:
        """List remaining superseded directories, safe to delete once earlier readers finish."""
        commits = self._commits()
        existing_dirs = list_dir(self.spark, f"{self.path}/_versions")
        superseded = sorted(set(commits) - set(_get_active_commits(commits)))
        return [
            self._folder(commit)
            for commit in superseded
            if f"_commit={commit.number}" in existing_dirs
        ]

    def _commits(self) -> list[_Commit]:
        markers = (
            name.split("-", 3) for name in list_dir(self.spark, f"{self.path}/_commits")
        )
        return [
            _Commit(int(version), int(since), kind, unquote(label))
            for version, since, kind, label in markers
        ]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/_versions/_commit={commit.number}"

    def _marker(self, commit: _Commit) -> str:
        name = f"{commit.number:010d}-{commit.since}-{commit.kind}-{quote(commit.label, safe='')}"
        return f"{self.path}/_commits/{name}"

    def _write(
        self,
        commits: list[_Commit],
        df: DataFrame,
        kind: str,
        label: str = "",
        since: int = 0,
    ) -> list[_Commit]:
        version = commits[-1].number + 1 if commits else 1
        commit = _Commit(version, since or version, kind, label)
        materialize(df, self._folder(commit))
        create_marker(self.spark, self._marker(commit))
        self._own.add(commit)
        return [*commits, commit]

    def _expire(self, commits: set[_Commit]) -> None:
        paths = [self._folder(commit) for commit in commits]
        paths += [
            self._marker(commit)
            for commit in commits
            if not (self.keep_labels and commit.label)
        ]
        for path in paths:
            file_system, hadoop_path = locate(self.spark, path)
            file_system.delete(hadoop_path, True)
        self._own -= commits

    def _worth_merging(self, active_commits: list[_Commit]) -> list[_Commit]:
        """Select commits to compact, skipping leading ones larger than all later ones combined."""
        sizes = [
            size_in_bytes(self.spark, self._folder(commit)) for commit in active_commits
        ]
        start = 0
        while start < len(active_commits) - 2 and sizes[start] > sum(
            sizes[start + 1 :]
        ):
            start += 1
        return active_commits[start:]

    def _overlay(
        self, commits: list[_Commit], touching: DataFrame | None = None
    ) -> DataFrame:
        if len(commits) == 1:
            return self._scan(commits, touching).drop("_commit")
        if commits[0].kind == _FULL:
            snapshot, changes = (
                self._overlay(group, touching) for group in (commits[:1], commits[1:])
            )
            unchanged = skew_lookup_join(
                snapshot, changes.select(*self.keys), self.keys, "left_anti"
            )
            return unchanged.unionByName(changes)
        versions = self._scan(commits, touching)
        columns = versions.drop("_commit").columns
        values = struct(*[name for name in columns if name not in self.keys])
        latest = versions.groupBy(*self.keys).agg(
            max_by(values, "_commit").alias("latest")
        )
        return latest.select(*self.keys, "latest.*").select(*columns)

    def _scan(self, commits: list[_Commit], touching: DataFrame | None) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/_versions"
        )
        versions = reader.parquet(*map(self._folder, commits))
        return (
            versions
            if touching is None
            else apply_bloom_filter(versions, touching, self.keys)
        )


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    active: list[_Commit] = []
    for commit in commits:
        active = [previous for previous in active if previous.number < commit.since] + [
            commit
        ]
    return active
