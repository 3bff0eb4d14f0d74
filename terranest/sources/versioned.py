"""Merge-on-read upserts and deletes on plain Parquet, for incrementally updated tables.

Each merge writes only the changed rows to a numbered delta directory, which is committed once its
``_SUCCESS`` file exists. An interrupted merge therefore leaves the table unchanged, and no merge
overwrites the files it reads. Once ``COMPACT_AFTER`` deltas have accumulated, the newest are compacted
into one, together with any older versions that are not much larger. A large table is therefore
rewritten only when its deltas have grown to a comparable size.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terranest.operators.joins import union_by_name
from terranest.runtime import files

COMPACT_AFTER = 16
DELETED = "_deleted"
KEYS_PER_RANGE = 1 << 22

_NUM_RANGE_PARTITIONS = 4096


class _Version(NamedTuple):
    """A version directory containing the combined result of merges ``first`` through ``number``."""

    number: int
    first: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path`` with a unique, non-null primary ``key``.

    With ``by_range``, full snapshots and compacted versions are range-partitioned on the first key
    column, which must be an integer, so that ``read_near`` can prune most partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    by_range: bool = False

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(
            df.select(*self._columns()), _next_version_number(self._current()), "whole"
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert rows by key, or delete them where an optional ``DELETED`` column is true.

        Streams pass their batch ID as ``version``, which makes replaying a batch idempotent.
        """
        current = self._current()
        if version is None:
            version = _next_version_number(current)
        elif version < _next_version_number(current):
            return
        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        changes = changes.select(*self._columns(), is_deleted.alias(DELETED))
        if sum(existing.kind != "whole" for existing in current) < COMPACT_AFTER:
            self._write(changes, version, "changes")
        elif (to_compact := self._worth_folding(current)) == current:
            self._write(self._apply(self.read(), changes), version, "whole")
        else:
            self._write(
                self._latest([*map(self._scan, to_compact), changes]),
                version,
                f"since{to_compact[0].first}",
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table's state prior to version ``before``."""
        return self._rows(self._current(before))

    def read_near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but may prune rows whose first key column is not in the single-column ``keys``."""
        current = self._current(before)
        if not any(self._is_ranged(version.kind) for version in current):
            return self._rows(current)
        return self._rows(
            current,
            [
                key_range
                for (key_range,) in keys.select(_range_partition(*keys.columns))
                .distinct()
                .collect()
            ],
        )

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need. They can be deleted once existing readers finish."""
        current = self._current()
        return [
            old.path
            for old in self._listed()
            if old.number < _next_version_number(current) and old not in current
        ]

    def _rows(
        self, versions: list[_Version], key_ranges: list[int] | None = None
    ) -> DataFrame:
        scans = [self._scan(version, key_ranges) for version in versions]
        base_df = (
            scans.pop(0).drop(DELETED)
            if versions and versions[0].kind == "whole"
            else self._empty()
        )
        return self._apply(base_df, self._latest(scans)) if scans else base_df

    def _scan(
        self, version: _Version, key_ranges: list[int] | None = None
    ) -> DataFrame:
        paths = [version.path]
        if key_ranges is not None and self._is_ranged(version.kind):
            paths = files.glob_paths(
                self.spark,
                f"{version.path}/key_range={{{','.join(map(str, key_ranges))}}}",
            )
        df = self.spark.read.schema(f"{self.schema}, {DELETED} boolean").parquet(*paths)
        return df.drop("key_range")

    def _latest(self, changes: list[DataFrame]) -> DataFrame:
        if len(changes) == 1:
            return changes[0]
        numbered = union_by_name(
            df.withColumn("_order", F.lit(i)) for i, df in enumerate(changes)
        )
        latest = F.max_by(F.struct(*changes[0].columns), "_order")
        return numbered.groupBy(*self.key).agg(latest.alias("_row")).select("_row.*")

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base_df.join(changes, list(self.key), "anti").select(
            *base_df.columns
        )
        return unchanged.unionByName(changes.filter(f"NOT {DELETED}").drop(DELETED))

    def _worth_folding(self, current: list[_Version]) -> list[_Version]:
        """Select versions to compact: the newest, plus older ones while each is at most twice the size of all later ones."""
        sizes = [files.size(self.spark, version.path) for version in current]
        first = len(current) - max(COMPACT_AFTER // 2, 1)
        while first and sizes[first - 1] <= 2 * sum(sizes[first:]):
            first -= 1
        return current[first:]

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _columns(self) -> list[str]:
        return self._empty().columns

    def _is_ranged(self, kind: str) -> bool:
        return self.by_range and kind != "changes"

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        writer = df.write
        if self._is_ranged(kind):
            partitioned = df.withColumn(
                "key_range", _range_partition(self.key[0])
            ).hint("rebalance", "key_range")
            writer = partitioned.write.partitionBy("key_range")
        writer.mode("overwrite").parquet(f"{self.path}/{version:010d}-{kind}")

    def _listed(self) -> list[_Version]:
        paths = files.glob_paths(self.spark, f"{self.path}/*")
        matches = (
            re.fullmatch(r".*/(\d+)-(whole|changes|since)(\d*)", path) for path in paths
        )
        return [
            _Version(int(m[1]), 0 if m[2] == "whole" else int(m[3] or m[1]), m[2], m[0])
            for m in matches
            if m
        ]

    def _current(self, before: int | None = None) -> list[_Version]:
        """Return the committed versions that make up the table, oldest first. Superseded ones are never opened."""
        current = []
        for version in reversed(self._listed()):
            if (before is None or version.number < before) and files.exists(
                self.spark, f"{version.path}/_SUCCESS"
            ):
                current.insert(0, version)
                before = version.first
        return current


def _next_version_number(current: list[_Version]) -> int:
    return current[-1].number + 1 if current else 0


def _range_partition(key: str) -> Column:
    return F.expr(f"pmod({key} div {KEYS_PER_RANGE}, {_NUM_RANGE_PARTITIONS})")
