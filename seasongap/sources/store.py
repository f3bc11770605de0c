"""Versioned Parquet storage with atomic commits.

Every write goes to a new numbered directory under the result's path and becomes visible only once
its commit marker exists. Readers use the latest committed version, so an interrupted run leaves
the previous result intact. Versions are never deleted or overwritten.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasongap.folders import Folder, ScratchFolder
from seasongap.operators.joins import join_null_safe

COMMIT_MARKER = "_COMMITTED"

# A file that holds the name of the current version, for readers outside this package.
POINTER_FILE = "CURRENT"

# Compact a keyed table's modified buckets once this many merges have accumulated.
MERGES_PER_COMPACTION = 16

# Target bucket size. A keyed table is rebucketed when its buckets average over twice this size.
BUCKET_BYTES = 64 << 20

_LAYOUT_FILE = "_layout.json"

_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-(changes|full)-[0-9a-f]+")


class Version(NamedTuple):
    number: int
    is_full: bool
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """Manages the numbered versions of one dataset. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def committed(self, up_to: int | None = None) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._folder.names()):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if not match or (up_to is not None and int(match[1]) > up_to):
                continue
            if self._folder.contains(f"{name}/{COMMIT_MARKER}"):
                yield Version(int(match[1]), match[2] == "full", self._path(name))

    def live(self, up_to: int | None = None) -> list[Version]:
        """Return the latest committed full snapshot and all later deltas, oldest first."""
        versions = []
        for version in self.committed(up_to):
            versions.append(version)
            if version.is_full:
                break
        return versions[::-1]

    def current(self) -> Version:
        versions = self.live()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self._folder.path}")
        return versions[-1]

    def next_number(self) -> int:
        return next((version.number + 1 for version in self.committed()), 0)

    def commit(
        self,
        write: Callable[[str], None],
        is_full: bool = True,
        number: int | None = None,
    ) -> str:
        """Call ``write`` on a new version directory, mark it committed and return its path."""
        number = self.next_number() if number is None else number
        prefix = f"v{number:010d}-{'full' if is_full else 'changes'}"
        # The attempt counter makes directories with the same prefix sort in write order.
        attempt = sum(name.startswith(prefix) for name in self._folder.names())
        name = f"{prefix}-{attempt:03x}{uuid.uuid4().hex[:5]}"
        write(self._path(name))
        self._folder.touch(f"{name}/{COMMIT_MARKER}")
        return self._path(name)

    def replace(self, write: Callable[[str], None]) -> str:
        """Commit a full snapshot, update the pointer file and return the snapshot's path."""
        path = self.commit(write)
        name = path.rpartition("/")[2]
        self._folder.replace_file(
            POINTER_FILE, lambda tmp: self._folder.write_text(tmp, name)
        )
        return path

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet snapshot that supersedes the previous one, and read it back."""
    spark = df.sparkSession
    version_path = VersionedFolder(spark, path).replace(df.write.parquet)
    return spark.read.schema(df.schema).parquet(version_path)


def publish_at(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging directory, then rename it to the fixed path ``parent/name``.

    The previous result is kept under a hidden name. Readers see the old result, the new one, or
    briefly neither, but never partial output.
    """
    folder = Folder(spark, parent)
    staging_name = f"_{name}-{uuid.uuid4().hex[:8]}"
    write(f"{folder.path}/{staging_name}")
    if folder.contains(name):
        folder.rename(name, f"{staging_name}-replaced")
    folder.rename(staging_name, name)
    return f"{folder.path}/{name}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written by :func:`publish`."""
    return spark.read.parquet(VersionedFolder(spark, path).current().path)


class _BucketLayout(NamedTuple):
    """A keyed table's bucket count and the version directory that holds each populated bucket."""

    buckets: int
    homes: dict[str, str]


class KeyedTable:
    """A merge-on-read Parquet table in which a merge replaces all rows for each incoming key.

    A merge writes only a delta, which readers apply to the latest full snapshot with an anti
    join. Rows are hash-bucketed by their ``lookup`` columns (the keys by default), so
    :meth:`matching` reads, and compaction rewrites, only the affected buckets. A key must always
    have the same ``lookup`` values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup: Sequence[str] | None = None,
    ):
        self.keys = list(keys)
        self.lookup = list(lookup or keys)
        self._types = StructType.fromDDL(schema)
        self.columns = self._types.names
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)
        self._versions = VersionedFolder(spark, path)

    def next_version(self) -> int:
        return self._versions.next_number()

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already exists."""
        if not self._versions.live():
            self._store_full(df.select(*self.columns), _BucketLayout(1, {}), number=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, by default the latest. A new table is empty."""
        return self._read_buckets(self._versions.live(version))

    def covering(self, probe_df: DataFrame, version: int | None = None) -> DataFrame:
        """Read only the buckets that the ``lookup`` values in ``probe_df`` hash to."""
        versions = self._versions.live(version)
        bucket_filter = None
        if (num_buckets := self._layout(versions).buckets) > 1:
            bucket_rows = (
                probe_df.select(self._bucket(num_buckets)).distinct().collect()
            )
            bucket_filter = {f"_bucket={bucket_id}" for (bucket_id,) in bucket_rows}
        return self._read_buckets(versions, bucket_filter)

    def matching(self, probe_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose ``lookup`` values match any row in ``probe_df``."""
        keys_df = probe_df.select(self.lookup).distinct()
        return join_null_safe(
            self.covering(probe_df, version), keys_df, self.lookup, "left_semi"
        )

    def merged_since(self, version: int) -> DataFrame:
        """Return the rows upserted by all merges at or after ``version``."""
        recent = takewhile(lambda v: v.number >= version, self._versions.committed())
        return (
            self._read_merges(list(recent)).filter("NOT _removed").select(*self.columns)
        )

    def merge(
        self, df: DataFrame, removed: Column | bool = False, version: int | None = None
    ) -> None:
        """Replace all rows for each key in ``df``. Rows flagged by ``removed`` are tombstones.

        An already committed ``version`` is skipped, so replaying a streaming micro-batch is
        idempotent.
        """
        versions = self._versions.live()
        next_version = versions[-1].number + 1 if versions else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        delta_df = df.select(
            *self.columns,
            F.lit(version).cast("bigint").alias("_version"),
            F.lit(removed).alias("_removed"),
        )
        num_buckets = self._layout(versions).buckets
        path = self._versions.commit(
            lambda folder: self._write(delta_df, folder, num_buckets),
            is_full=False,
            number=version,
        )
        if (
            len(versions) >= MERGES_PER_COMPACTION
            or self._growth(path, num_buckets) > 2
        ):
            self._compact()

    def _compact(self) -> None:
        versions = self._versions.live()
        num_buckets, locations = self._layout(versions)
        dirty = {
            name for v in versions if not v.is_full for name in self._buckets_in(v.path)
        }
        kept = _BucketLayout(
            num_buckets, {name: locations[name] for name in locations.keys() - dirty}
        )
        self._store_full(self._read_buckets(versions, dirty), kept, versions[-1].number)

    def _store_full(
        self, df: DataFrame, kept: _BucketLayout, number: int, may_grow: bool = True
    ) -> None:
        """Commit a full snapshot of ``df`` plus the ``kept`` buckets from earlier versions."""

        def write_snapshot(path: str) -> None:
            self._write(df, path, kept.buckets)
            locations = kept.homes | dict.fromkeys(
                self._buckets_in(path), path.rpartition("/")[2]
            )
            Folder(self._spark, path).write_text(
                _LAYOUT_FILE, json.dumps([kept.buckets, locations])
            )

        growth_factor = self._growth(
            self._versions.commit(write_snapshot, number=number), kept.buckets
        )
        if may_grow and growth_factor > 2:
            self._store_full(
                self.read(),
                _BucketLayout(kept.buckets * growth_factor, {}),
                number,
                may_grow=False,
            )

    def _growth(self, path: str, num_buckets: int) -> int:
        """Return a version's average bucket size as a multiple of ``BUCKET_BYTES``, rounded up."""
        return math.ceil(Folder(self._spark, path).size() / num_buckets / BUCKET_BYTES)

    def _bucket(self, num_buckets: int) -> Column:
        lookup_cols = (
            F.col(name).cast(self._types[name].dataType) for name in self.lookup
        )
        return F.pmod(F.xxhash64(*lookup_cols), F.lit(num_buckets)).alias("_bucket")

    def _write(self, df: DataFrame, path: str, num_buckets: int) -> None:
        if num_buckets == 1:
            df.write.parquet(f"{path}/_bucket=0")
        else:
            bucketed_df = df.select("*", self._bucket(num_buckets)).hint(
                "rebalance", "_bucket"
            )
            bucketed_df.write.parquet(path, partitionBy="_bucket")

    def _layout(self, versions: list[Version]) -> _BucketLayout:
        if not versions or not versions[0].is_full:
            return _BucketLayout(1, {})
        return _BucketLayout(
            *json.loads(self._folder.read_text(f"{versions[0].name}/{_LAYOUT_FILE}"))
        )

    def _buckets_in(self, path: str) -> list[str]:
        return [
            name
            for name in Folder(self._spark, path).names()
            if name.startswith("_bucket=")
        ]

    def _read_buckets(
        self, versions: list[Version], bucket_filter: set[str] | None = None
    ) -> DataFrame:
        locations = self._layout(versions).homes
        base_df = self._scan(
            [(folder, name) for name, folder in locations.items()],
            bucket_filter,
            self._schema,
        )
        delta_versions = [v for v in versions if not v.is_full]
        if not delta_versions:
            return base_df
        delta_df = self._read_merges(delta_versions, bucket_filter)
        unchanged_df = join_null_safe(
            base_df, delta_df.select(*self.keys), self.keys, "left_anti"
        )
        if len(delta_versions) > 1:
            latest_df = delta_df.groupBy(*self.keys).agg(
                F.max("_version").alias("_version")
            )
            delta_df = join_null_safe(
                delta_df, latest_df, [*self.keys, "_version"], "left_semi"
            )
        return unchanged_df.unionByName(
            delta_df.filter("NOT _removed").select(*self.columns)
        )

    def _read_merges(
        self, versions: list[Version], bucket_filter: set[str] | None = None
    ) -> DataFrame:
        partitions = [
            (v.name, name)
            for v in versions
            if not v.is_full
            for name in self._buckets_in(v.path)
        ]
        return self._scan(
            partitions,
            bucket_filter,
            f"{self._schema}, _version BIGINT, _removed BOOLEAN",
        )

    def _scan(
        self,
        partitions: list[tuple[str, str]],
        bucket_filter: set[str] | None,
        schema: str,
    ) -> DataFrame:
        """Read the (version, bucket) partitions, pruned to ``bucket_filter`` if it is given."""
        selected = (
            p for p in partitions if bucket_filter is None or p[1] in bucket_filter
        )
        if paths := [
            f"{self._folder.path}/{version}/{bucket}" for version, bucket in selected
        ]:
            return self._spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
        return self._spark.createDataFrame([], schema).limit(0)


def materialize_lookup_table(df: DataFrame, lookup: Sequence[str]) -> KeyedTable:
    """Materialize ``df`` as a keyed table so that each batch reads only the buckets it needs."""
    spark = df.sparkSession
    table = KeyedTable(spark, ScratchFolder(spark).path, df.schema.toDDL(), lookup)
    table.seed(df)
    return table
