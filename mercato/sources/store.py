"""Stored tables with all-or-nothing replacement on plain Parquet.

A full refresh must never leave a reader looking at half a table, and a
failed key check must leave the previous table in place.  Plain Parquet
folders give neither when overwritten in place, so each table here is:

    <root>/<table>/snap-<id>/        one folder per write, written once
    <root>/<table>/_commits/<id>/    one small record per successful write

A write goes to a fresh snapshot folder, is read back and validated, and only
then gets its commit record.  Readers take the snapshot of the newest commit (found by listing the commit
folders, so only one small record is read however many versions exist).
A run that stops part way leaves at most a snapshot without a commit, which
no reader ever sees; rerunning simply writes and commits a new snapshot.
Nothing is deleted, so the previous version stays readable for rollback;
old snapshots can be pruned by whoever operates the store.

Partitioned tables (``write(..., partition=...)``) record a manifest: one
folder per partition value.  ``upsert`` rewrites only the partitions that an
update touches into a new snapshot and points the manifest at them, so
untouched partitions are neither read nor rewritten.

``append_versions`` rewrites nothing at all: it stores the changed rows beside
the others, and readers take the latest version of each key.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mercato.operators.first_row import first_per_key

_COMMIT_SCHEMA = "snapshot string, committed string, rows long, parts string, keys string"
_PART = "__part"
_PART_COPY = "__part_value"
#: Part names of appended versions start so and go on with the time, so that later ones sort after earlier ones.
_VERSION = "version-"


def _match_keys(rows: DataFrame, updates: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join of ``rows`` with the distinct keys of ``updates``, NULL equal to NULL."""
    probe = updates.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(probe[f"__k_{k}"]) for k in keys])
    return rows.join(probe, cond, how)


class TableStore:
    """Named tables under ``root`` with snapshot writes and commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _table_dir(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _newest_commit_folder(self, name: str) -> str | None:
        """The newest finished commit folder of ``name``, found by listing only.

        Commit folders are named by time, so they are walked newest first and
        the walk stops at the first finished one (its part file sits in the
        folder itself; a write that stopped leaves files only under
        ``_temporary``).  Normally only the newest folder is opened.
        """
        sc = self.spark.sparkContext
        jpath = sc._jvm.org.apache.hadoop.fs.Path
        commits = jpath(os.path.join(self._table_dir(name), "_commits"))
        fs = commits.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(commits):
            return None
        folders = sorted((st.getPath().getName() for st in fs.listStatus(commits) if st.isDirectory()), reverse=True)
        for folder in folders:
            children = fs.listStatus(jpath(commits, folder))
            if any(c.isFile() and c.getPath().getName().startswith("part-") for c in children):
                return os.path.join(self._table_dir(name), "_commits", folder)
        return None

    def _newest_commit(self, name: str):
        """The newest commit record; only that one record is read."""
        folder = self._newest_commit_folder(name)
        if folder is None:
            return None
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(folder).collect()
        except AnalysisException:
            return None
        return rows[0] if rows else None

    def current_snapshot(self, name: str) -> str | None:
        """Folder of the newest committed snapshot of ``name``, if any."""
        commit = self._newest_commit(name)
        return commit["snapshot"] if commit else None

    def _manifest(self, name: str) -> dict[str, str] | None:
        commit = self._newest_commit(name)
        if commit is None:
            return None
        if commit["parts"] is None:
            return {"": commit["snapshot"]}
        return json.loads(commit["parts"])

    def folders(self, name: str) -> dict[str, str]:
        """Folder of each partition value of ``name``'s current version; '' for a table in one folder."""
        manifest = self._manifest(name)
        if manifest is None:
            raise KeyError(f"table {name!r} has no committed snapshot under {self.root}")
        return manifest

    def exists(self, name: str) -> bool:
        return self._newest_commit(name) is not None

    def _read_folders(self, folders: list[str], keep_part: bool = False) -> DataFrame:
        df = self.spark.read.parquet(*folders)
        if _PART_COPY in df.columns and not keep_part:
            df = df.drop(_PART_COPY)
        return df

    def read(self, name: str) -> DataFrame:
        commit = self._newest_commit(name)
        if commit is None or commit["keys"] is None:
            return self._read_folders(sorted(self.folders(name).values()))
        return self._latest(json.loads(commit["parts"]), json.loads(commit["keys"]))

    def _latest(self, parts: dict[str, str], keys: Sequence[str]) -> DataFrame:
        """The rows of a table with appended versions: the latest of each key, and stored rows that none replaces."""
        appended = [folder for part, folder in parts.items() if part.startswith(_VERSION)]
        versions = self._read_folders(sorted(appended), keep_part=True)
        latest = versions if len(appended) == 1 else first_per_key(versions, keys, [F.col(_PART_COPY).desc()])
        first = self._read_folders(sorted(set(parts.values()) - set(appended)))
        return _match_keys(first, versions, keys, "left_anti").unionByName(latest.drop(_PART_COPY))

    def _new_snapshot(self, name: str) -> tuple[str, str]:
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        return stamp, os.path.join(self._table_dir(name), f"snap-{stamp}")

    def _commit(self, name: str, stamp: str, snap: str, rows: int, parts: dict[str, str] | None, keys: Sequence[str] | None = None) -> None:
        listed = [None if parts is None else json.dumps(parts, sort_keys=True), None if keys is None else json.dumps(list(keys))]
        record = self.spark.createDataFrame([(snap, stamp, rows, *listed)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(os.path.join(self._table_dir(name), "_commits", stamp))

    def _write_parts(self, df: DataFrame, partition: Column, snap: str) -> dict[str, str]:
        """Write ``df`` one folder per value of ``partition``; returns the folders.

        Rows are gathered by value first, so a value gets few files however
        many tasks held its rows.  An empty table gets one folder with an empty file.
        """
        tagged = df.withColumn(_PART, partition.cast("string")).withColumn(_PART_COPY, F.col(_PART))
        tagged.hint("rebalance", _PART).write.mode("errorifexists").partitionBy(_PART).parquet(snap)
        schema = tagged.drop(_PART).schema
        values = [r[0] for r in self.spark.read.schema(schema).parquet(snap).select(_PART_COPY).distinct().collect()]
        if values:
            return {str(v): os.path.join(snap, f"{_PART}={v}") for v in values}
        self.spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(snap, "empty"))
        return {"": os.path.join(snap, "empty")}

    def write(
        self,
        name: str,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        partition: Column | None = None,
    ) -> DataFrame:
        """Store ``df`` as the new version of ``name`` and return it as stored.

        ``validate`` runs on the written snapshot before it is committed; if
        it raises, the previous version stays current.  With ``partition``
        (a Column whose values are short plain words such as months or bucket
        numbers) the table is stored one folder per value, ready for
        :meth:`upsert`.
        """
        stamp, snap = self._new_snapshot(name)
        if partition is None:
            df.write.mode("errorifexists").parquet(snap)
            stored = self.spark.read.parquet(snap)
            parts = None
        else:
            parts = self._write_parts(df, partition, snap)
            stored = self._read_folders(sorted(parts.values()))
        if validate is not None:
            validate(stored)
        rows = stored.count()
        self._commit(name, stamp, snap, rows, parts)
        return stored

    def stage(self, name: str, df: DataFrame) -> tuple[str, str, DataFrame]:
        """Write ``df`` as a snapshot of ``name`` without committing it.

        Returns a handle for :meth:`commit_staged`.  Several tables can be
        staged, checked together and committed only if all pass.
        """
        stamp, snap = self._new_snapshot(name)
        df.write.mode("errorifexists").parquet(snap)
        return stamp, snap, self.spark.read.parquet(snap)

    def commit_staged(self, name: str, handle: tuple[str, str, DataFrame]) -> DataFrame:
        """Make a staged snapshot the current version of ``name``."""
        stamp, snap, stored = handle
        self._commit(name, stamp, snap, stored.count(), None)
        return stored

    def upsert(
        self,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        partition: Column,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Merge ``updates`` into partitioned table ``name`` by ``keys``.

        By default an update replaces the stored row with the same key.
        ``resolve`` instead turns the union of a touched partition's stored
        rows and the updates into its new rows (for instance, keep the best
        version per key whatever the arrival order).  Partitions are touched when an update lands in them or when
        a stored row with an updated key lives there, so a key that moves to
        another partition leaves no stale copy.  Only key columns and the
        partition tag are scanned to find those partitions.  ``validate`` runs
        on the merged table before it is committed.
        """
        manifest = self._manifest(name) or {}
        if any(part.startswith(_VERSION) for part in manifest):
            raise ValueError(f"table {name!r} has appended versions; write it anew before its partitions are updated")
        tagged_updates = updates.withColumn(_PART_COPY, partition.cast("string"))
        if manifest:
            current = self._read_folders(sorted(manifest.values()), keep_part=True)
            moved = _match_keys(current.select(*keys, _PART_COPY), updates, keys, "left_semi").select(_PART_COPY)
            touched_rows = tagged_updates.select(_PART_COPY).union(moved).distinct().collect()
            touched = sorted({str(r[0]) for r in touched_rows})
            old_folders = [manifest[p] for p in touched if p in manifest]
            old = self._read_folders(old_folders) if old_folders else None
        else:
            touched = sorted({str(r[0]) for r in tagged_updates.select(_PART_COPY).distinct().collect()})
            old = None
        if resolve is None:
            kept = None if old is None else _match_keys(old, updates, keys, "left_anti")
            merged = updates if kept is None else kept.unionByName(updates)
        else:
            merged = resolve(updates if old is None else old.unionByName(updates))
        stamp, snap = self._new_snapshot(name)
        new_manifest = {p: f for p, f in manifest.items() if p not in touched} | self._write_parts(merged, partition, snap)
        stored = self._read_folders(sorted(new_manifest.values()))
        if validate is not None:
            validate(stored)
        self._commit(name, stamp, snap, stored.count(), new_manifest)
        return stored

    def append_versions(
        self,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Add rows to ``name`` that replace stored ones with the same ``keys``; no stored row is read or rewritten.

        ``updates`` holds each key once.  ``validate`` runs on them, as stored,
        before they are committed.  Reading joins the stored rows with the
        appended keys, so a table that took many batches is best written anew
        once in a while, as publishing it does.
        """
        commit, manifest = self._newest_commit(name), self.folders(name)
        if commit["keys"] is not None and json.loads(commit["keys"]) != list(keys):
            raise ValueError(f"earlier versions of {name!r} have the keys {commit['keys']}")
        stamp, snap = self._new_snapshot(name)
        updates.withColumn(_PART_COPY, F.lit(_VERSION + stamp)).write.mode("errorifexists").parquet(snap)
        stored = self._read_folders([snap])
        if validate is not None:
            validate(stored)
        parts = manifest | {_VERSION + stamp: snap}
        self._commit(name, stamp, snap, stored.count(), parts, keys)
        return self._latest(parts, keys)
