"""Versioned Parquet tables with atomic commits.

Parquet cannot be updated in place, and overwriting a directory exposes partial writes. Each write therefore
goes to a new directory, `<table>/data/_commit=<commit id>/_part=<day or bucket>`, and becomes visible only once
a new table version references it. A write may carry a label, such as a run ID or a batch number; each label is
committed at most once, making retries idempotent. Files are never deleted, so concurrent readers are unaffected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tagwarden.functions.text import cell
from tagwarden.functions.times import to_naive_utc, time_literal
from tagwarden.session import get_shuffle_partitions
from tagwarden.sources.config_rows import create_config_df
from tagwarden.sources.files import Folder, files_fingerprint
from tagwarden.sources.schemas import TEXT, find_field, build_schema
from tagwarden.sources.versions import Segment, Version, Versions

# Tells a merge function which commit a row came from. Values sort in write order.
COMMIT_COLUMN = "_commit"

_PART = "_part"
_UNDIVIDED = "all"
_UNDATED = "undated"
_IN_ORIGIN = "origin"
_MIN_SEGMENTS_TO_COMPACT = 4


class ConcurrentWriteError(RuntimeError):
    """Raised when a table rewrite conflicts with a concurrent write."""


class StaleCopyError(RuntimeError):
    """Raised when the source of a copy-on-write table has changed since it was copied."""


class StoredTable:
    """A versioned table in a directory. Appends may run concurrently; a rewrite needs exclusive access.

    With `origin`, the table is copy-on-write: version 0 reads from that source DataFrame, which is
    neither copied up front nor ever modified. `defaults` fill columns that an append omits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        origin: DataFrame | None = None,
        defaults: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._origin = origin
        self._defaults = defaults or {}
        self._versions = Versions(spark, path)

    @property
    def version(self) -> int:
        """The latest version number, which increases with every commit."""
        return self._versions.latest().number

    def has(self, label: str) -> bool:
        """Return whether a write with this label has ever been committed."""
        return self._versions.has(label, self._versions.latest())

    def read(self) -> DataFrame:
        """Return a snapshot of the latest version. Later writes do not affect it."""
        snapshot = self._versions.latest()
        return self._rows(snapshot, snapshot.segments).drop(COMMIT_COLUMN, _PART)

    def append(
        self, rows: DataFrame, label: str | None = None, partition: str | None = None
    ) -> bool:
        """Append rows, matching columns by name. Return False if the label was already committed.

        If all rows belong to one partition, passing it as `partition` avoids a sort.
        """
        base = self._versions.latest()
        if self._versions.has(label, base):
            return False
        rows = self._conform(rows, base)
        new_segments = self._write(rows, base, partition)
        while not self._versions.has(label, base):
            schema = (
                base.schema
                if base.schema or self._follows_origin(base)
                else rows.schema.jsonValue()
            )
            if self._publish(
                base,
                base._replace(
                    segments=base.segments + new_segments, schema=schema, label=label
                ),
            ):
                return True
            base = self._versions.latest()
        return False

    def create(self, rows: DataFrame) -> DataFrame:
        """Like `replace`, but raise `FileExistsError` if the table has already been written."""
        if self.version:
            raise FileExistsError(f"{self.path} exists already")
        return self.replace(rows)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table and return the stored rows. `rows` may be derived from the table itself."""
        with self.replacing(rows, label) as stored_df:
            return stored_df

    @contextmanager
    def replacing(
        self, rows: DataFrame, label: str | None = None
    ) -> Iterator[DataFrame]:
        """Stage an overwrite and yield the staged rows. Commit only if the block exits without error."""
        base = self._versions.latest()
        fingerprint = self._origin_fingerprint()
        new_version = Version(
            0, self._write(rows, base), rows.schema.jsonValue(), fingerprint, label
        )
        yield self._scan(new_version, new_version.segments).drop(COMMIT_COLUMN, _PART)
        self._supersede(base, new_version)

    def reset(self) -> None:
        """Discard all changes, so that the table reads from `origin` again."""
        self._supersede(self._versions.latest(), Version())

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column of nulls unless the name exists (case-insensitive). This is a metadata-only change."""
        base = self._versions.latest()
        if not find_field(schema := self._layout(base), name):
            new_schema = StructType([*schema, *build_schema(**{name: data_type})])
            self._supersede(
                base, base._replace(schema=new_schema.jsonValue(), label=None)
            )

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which the condition is true. Only partitions with matching rows are rewritten."""
        base = self._versions.latest()
        self._delete(base, condition, base.segments)

    def superseded_folders(self) -> list[str]:
        """List data directories that were replaced or never committed. Delete them only while no job is running."""
        active_segments = set(self._versions.latest().segments)
        commit_ids = _list_partition_values(Folder(self.spark, f"{self.path}/data"))
        return [
            self._folder(seg)
            for commit_id in commit_ids
            for seg in self._segments_of(commit_id)
            if seg not in active_segments
        ]

    def _part(self, base: Version) -> Column | None:
        """Return the partition expression, or None if the table is unpartitioned."""
        return None

    def _folder(self, segment: Segment) -> str:
        return (
            f"{self.path}/data/{COMMIT_COLUMN}={segment.write}/{_PART}={segment.part}"
        )

    def _segments_of(self, commit_id: str) -> tuple[Segment, ...]:
        partitions = _list_partition_values(
            Folder(self.spark, f"{self.path}/data/{COMMIT_COLUMN}={commit_id}")
        )
        return tuple(Segment(commit_id, partition) for partition in partitions)

    def _follows_origin(self, version: Version) -> bool:
        return self._origin is not None and version.copied_from is None

    def _origin_fingerprint(self) -> str:
        return "" if self._origin is None else files_fingerprint(self._origin)

    def _layout(self, version: Version) -> StructType:
        if version.schema is None and self._schema is None and self._origin is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return (
            StructType.fromJson(version.schema)
            if version.schema
            else self._schema or self._origin.schema
        )

    def _scan(self, version: Version, segments: Collection[Segment]) -> DataFrame:
        schema = StructType(
            [
                *self._layout(version),
                *build_schema(**{COMMIT_COLUMN: TEXT, _PART: TEXT}),
            ]
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return (
            reader.parquet(*map(self._folder, segments))
            if segments
            else create_config_df(self.spark, [], schema)
        )

    def _rows(self, version: Version, segments: Collection[Segment]) -> DataFrame:
        """Read the segments, unioned with `origin` if this version still reads from it."""
        if self._follows_origin(version):
            origin_df = self._origin.withColumn(_PART, F.lit(_IN_ORIGIN))
            return (
                origin_df.unionByName(self._scan(version, segments), True)
                if version.number
                else origin_df
            )
        if (
            version.copied_from
            and self._origin is not None
            and version.copied_from != self._origin_fingerprint()
        ):
            raise StaleCopyError(
                f"The input of {self.path} has changed since it was copied; reset or replace the copy"
            )
        return self._scan(version, segments)

    def _conform(self, rows: DataFrame, base: Version) -> DataFrame:
        if base.schema is None and self._schema is None and self._origin is None:
            return rows
        schema = self._layout(base)
        if unknown_columns := [
            name for name in rows.columns if not find_field(schema, name)
        ]:
            raise ValueError(f"{self.path} has no columns {unknown_columns}")
        missing_fields = [
            field for field in schema if not find_field(rows.schema, field.name)
        ]
        fill_values = {
            field.name: self._defaults.get(field.name, F.lit(None)).cast(field.dataType)
            for field in missing_fields
        }
        return rows.withColumns(fill_values).to(schema.toNullable())

    def _write(
        self, rows: DataFrame, base: Version, partition: str | None = None
    ) -> tuple[Segment, ...]:
        commit_id = f"{base.number + 1:010d}-{uuid4().hex[:12]}"
        if partition or (partition_expr := self._part(base)) is None:
            segment = Segment(commit_id, partition or _UNDIVIDED)
            rows.write.parquet(self._folder(segment))
            return (segment,)
        rows.withColumn(_PART, partition_expr).write.partitionBy(_PART).parquet(
            f"{self.path}/data/{COMMIT_COLUMN}={commit_id}"
        )
        return self._segments_of(commit_id)

    def _delete(
        self,
        base: Version,
        condition: Column,
        to_scan: Sequence[Segment],
        to_drop: Sequence[Segment] = (),
    ) -> None:
        matched_partitions = {
            partition
            for (partition,) in self._rows(base, to_scan)
            .filter(condition)
            .select(_PART)
            .distinct()
            .collect()
        }
        to_rewrite = [seg for seg in to_scan if seg.part in matched_partitions]
        if matched_partitions or to_drop:
            copied_from = (
                self._origin_fingerprint()
                if _IN_ORIGIN in matched_partitions
                else base.copied_from
            )
            affected_df = (
                self._rows(base, to_rewrite)
                if _IN_ORIGIN in matched_partitions
                else self._scan(base, to_rewrite)
            )
            new_segments = (
                self._write(
                    affected_df.filter(~condition.eqNullSafe(True)).drop(
                        COMMIT_COLUMN, _PART
                    ),
                    base,
                )
                if matched_partitions
                else ()
            )
            segments = (
                _exclude_segments(base.segments, {*to_rewrite, *to_drop}) + new_segments
            )
            self._supersede(
                base, Version(0, segments, self._layout(base).jsonValue(), copied_from)
            )

    def _supersede(self, base: Version, new_version: Version) -> None:
        if not self._publish(base, new_version):
            raise ConcurrentWriteError(
                f"{self.path} changed during this write; run it again"
            )

    def _publish(self, base: Version, new_version: Version) -> bool:
        return self._versions.follow(base, new_version)


class DatePartitionedTable(StoredTable):
    """A table partitioned by the date of a timestamp column, so that retention cost scales with the expired data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str,
        origin: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema, origin=origin)
        self._time = time_column

    @staticmethod
    def day_of(timestamp: datetime) -> str:
        """Return the partition value for a timestamp: the number of days since the Unix epoch."""
        return str((to_naive_utc(timestamp) - datetime(1970, 1, 1)).days)

    def newest_rows(self) -> DataFrame:
        """Return a superset of the latest rows: the latest partition, plus `origin` if the table still reads from it."""
        snapshot = self._versions.latest()
        latest_day = max(
            (seg.part for seg in snapshot.segments if seg.part != _UNDATED),
            key=int,
            default=_UNDATED,
        )
        return self._rows(
            snapshot, [seg for seg in snapshot.segments if seg.part == latest_day]
        ).drop(COMMIT_COLUMN, _PART)

    def expire(self, cutoff: datetime, where: Column | None = None) -> None:
        """Delete rows older than the cutoff, optionally only those matching `where`. Rows with a null timestamp are kept.

        Later partitions are pruned. Without `where`, earlier ones are dropped unread and only the cutoff day is rewritten.
        """
        base = self._versions.latest()
        cutoff_day = self.day_of(cutoff)
        candidates = [
            seg
            for seg in base.segments
            if seg.part != _UNDATED and int(seg.part) <= int(cutoff_day)
        ]
        to_drop = [
            seg for seg in candidates if where is None and seg.part != cutoff_day
        ]
        is_expired = cell(self._time) < time_literal(cutoff)
        self._delete(
            base,
            is_expired if where is None else is_expired & where,
            _exclude_segments(candidates, set(to_drop)),
            to_drop,
        )

    def _part(self, base: Version) -> Column:
        return F.coalesce(
            F.unix_date(cell(self._time).cast("date")).cast("string"), F.lit(_UNDATED)
        )


class UpsertTable(StoredTable):
    """A merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    `merge_fn` reduces rows from several commits to the current rows, for instance by keeping the latest; it
    may combine only rows with the same `key`. Keys are hashed into one bucket per shuffle partition of
    the session that first wrote the table. Buckets with several segments are merged on read. A bucket's
    latest segments are compacted with the preceding one once their combined size reaches its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._merge = merge_fn

    def read(self) -> DataFrame:
        """Return the current rows, merging buckets that have more than one segment."""
        snapshot = self._versions.latest()
        to_merge = [
            seg
            for segments in _group_by_partition(snapshot.segments)
            if len(segments) > 1
            for seg in segments
        ]
        compacted_df = self._scan(
            snapshot, _exclude_segments(snapshot.segments, set(to_merge))
        ).drop(COMMIT_COLUMN, _PART)
        return (
            compacted_df.unionByName(self._merged(snapshot, to_merge))
            if to_merge
            else compacted_df
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert a batch unless its label was already committed. The batch must already be merged by key."""
        self.append(rows, label)
        base = self._versions.latest()
        if to_compact := [
            seg
            for bucket in _group_by_partition(base.segments)
            for seg in self._due_for_folding(bucket)
        ]:
            segments = _exclude_segments(base.segments, set(to_compact)) + self._write(
                self._merged(base, to_compact), base
            )
            self._supersede(base, base._replace(segments=segments, label=None))

    def _merged(self, version: Version, segments: Sequence[Segment]) -> DataFrame:
        return self._merge(self._scan(version, segments)).select(
            *map(cell, self._layout(version).names)
        )

    def _due_for_folding(self, segments: Sequence[Segment]) -> Sequence[Segment]:
        start_indices = range(len(segments) - _MIN_SEGMENTS_TO_COMPACT + 1)
        sizes = [
            Folder(self.spark, self._folder(seg)).size()
            for seg in segments
            if start_indices
        ]
        return next(
            (
                segments[start:]
                for start in start_indices
                if sizes[start] <= sum(sizes[start + 1 :])
            ),
            (),
        )

    def _part(self, base: Version) -> Column:
        num_buckets = (
            int(base.segments[0].part.partition("of")[2])
            if base.segments
            else get_shuffle_partitions(self.spark)
        )
        return F.concat(
            F.pmod(F.hash(*map(cell, self._key)), F.lit(num_buckets)).cast("string"),
            F.lit(f"of{num_buckets}"),
        )

    def _write(
        self, rows: DataFrame, base: Version, partition: str | None = None
    ) -> tuple[Segment, ...]:
        """Rebalance by bucket before writing, to avoid one small file per task and bucket."""
        return super()._write(
            rows.withColumn(_PART, self._part(base)).hint("rebalance", _PART),
            base,
            partition,
        )


def _list_partition_values(folder: Folder) -> list[str]:
    return sorted(name.partition("=")[2] for name in folder.names() if "=" in name)


def _exclude_segments(
    segments: Sequence[Segment], excluded: set[Segment]
) -> tuple[Segment, ...]:
    return tuple(seg for seg in segments if seg not in excluded)


def _group_by_partition(segments: Sequence[Segment]) -> list[list[Segment]]:
    segments_by_partition = defaultdict(list)
    for seg in segments:
        segments_by_partition[seg.part].append(seg)
    return list(segments_by_partition.values())
