"""Incrementally updated tables. Each batch is written as one ``ResultStore`` table, so it is applied exactly once."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardlens.operators.joins import semi_join
from wardlens.operators.ordering import top_n_per_group
from wardlens.session import apply_default_settings, create_local_dataframe
from wardlens.sources import files
from wardlens.sources.results import ResultStore

MAX_PENDING = 8
MERGED_AT_ONCE = 16
# Batches with up to this many keys use page-level point lookups. Larger ones use a key range scan of their buckets.
MAX_LOOKUP_KEYS = 100_000
# Every file is checked against all keys in its scan, so large key sets are split into scans of a few buckets each.
KEYS_PER_SCAN = 2000
VERSION_COLUMN = "_version"
ADDRESS_COLUMN = "_address"
# Spark pushes an IN list down to Parquet as a chain of comparisons, whose cost is quadratic in the list length.
_KEYS_PER_LIST = 100
_BUCKET_SHIFT_BITS = 40
_COMPACTED_SUFFIX = "+merged"

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the most recently written row for each key."""
    return lambda df: top_n_per_group(df, keys, [F.desc(VERSION_COLUMN)], 1)


class BucketLookup(NamedTuple):
    """A scan for a set of keys: the buckets to read and the predicate Parquet uses to skip pages in them."""

    buckets: list[int]
    is_wanted: Column


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning of a table by ``key`` into bucket directories, so that a batch can skip most of them."""

    key: str
    count: int

    @classmethod
    def of(cls, results: ResultStore, key: str) -> HashBuckets:
        """Load the bucket count, fixed on first use to the configured shuffle partitions or default parallelism."""
        spark = results.spark
        rows = [
            (
                int(
                    spark.conf.get("spark.sql.shuffle.partitions", None)
                    or spark.sparkContext.defaultParallelism
                ),
            )
        ]
        return cls(
            key,
            results.store(
                "buckets", create_local_dataframe(spark, rows, "n_buckets int")
            )
            .first()
            .n_buckets,
        )

    def number(self) -> Column:
        """Return the bucket ID of each row."""
        return F.pmod(F.xxhash64(self.key), self.count)

    def address(self) -> Column:
        """Return each row's address: its bucket ID in the high bits and an offset from the same hash in the low bits.

        Files are sorted and searched by address. Sorting by key would prune poorly: every bucket spans the full key
        range, so each key would match a page in every bucket instead of only its own.
        """
        offset = F.shiftrightunsigned(F.xxhash64(self.key), 64 - _BUCKET_SHIFT_BITS)
        return (F.shiftleft(self.number(), _BUCKET_SHIFT_BITS) + offset).alias(
            ADDRESS_COLUMN
        )

    def lookups(self, df: DataFrame) -> list[BucketLookup]:
        """Plan scans that together return each stored row with a key in ``df`` once. They may return extra rows."""
        keys_df = df.select(self.key).dropna()
        addresses = (
            keys_df.select(self.address())
            .distinct()
            .limit(MAX_LOOKUP_KEYS + 1)
            .toArrow()[ADDRESS_COLUMN]
            .to_pylist()
        )
        if len(addresses) > MAX_LOOKUP_KEYS:
            bucket_ids, min_keys, max_keys = zip(
                *keys_df.groupBy(self.number())
                .agg(F.min(self.key), F.max(self.key))
                .collect()
            )
            return [
                BucketLookup(
                    list(bucket_ids),
                    F.col(self.key).between(min(min_keys), max(max_keys)),
                )
            ]
        apply_default_settings(
            df.sparkSession,
            {"spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_LIST)},
        )
        return [
            _build_address_lookup(chunk)
            for chunk in _split_into_chunks(sorted(addresses), KEYS_PER_SCAN)
        ]


class AppendTable:
    """An append-only table with one ``batch=N`` partition per batch."""

    def __init__(self, folder: ResultStore, schema: StructType):
        self.folder, self.schema = folder, schema

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been written."""
        return self.folder.has(f"batch={batch_id}")

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it already exists, and return the stored copy."""
        return self.folder.store(f"batch={batch_id}", df.select(self.schema.names))

    def read(self) -> DataFrame:
        """Read all batches."""
        return _scan_parquet(
            self.folder, [self.folder.path] if self.folder.names() else [], self.schema
        )


class HistoryTable:
    """The full history of batches, bucketed and sorted by address for key lookups.

    Every ``MERGED_AT_ONCE`` consecutive batches are also compacted into one run, and runs are compacted the same way.
    The number of files a lookup opens per bucket therefore grows only logarithmically with the number of batches.
    """

    def __init__(self, folder: ResultStore, schema: StructType, buckets: HashBuckets):
        self.folder = folder
        self.schema = schema
        self.buckets = buckets

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it already exists, and return the stored copy."""
        stored_df = self._store(batch_id, batch_id + 1, df)
        end = batch_id + 1
        size = MERGED_AT_ONCE
        while end % size == 0:
            self._store(
                end - size,
                end,
                _scan_parquet(
                    self.folder, self._folders(end - size, end, "*"), self.schema
                ),
            )
            size *= MERGED_AT_ONCE
        return stored_df

    def look_up(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Run the ``HashBuckets.lookups`` scans for ``keys_df`` over the batches with IDs below ``before``."""
        scans = [
            _scan_parquet(
                self.folder,
                self._folders(0, before, "{" + ",".join(map(str, bucket_ids)) + "}"),
                self.schema,
                predicate,
            )
            for bucket_ids, predicate in (
                self.buckets.lookups(keys_df) if before else []
            )
        ]
        return reduce(
            DataFrame.union, scans or [_scan_parquet(self.folder, [], self.schema)]
        )

    def matching(
        self, keys_df: DataFrame, join_keys: Sequence[str], before: int
    ) -> DataFrame:
        """Semi-join the batches with IDs below ``before`` to ``keys_df``, reading only the relevant pages."""
        candidates_df = self.look_up(keys_df, before)
        return (
            candidates_df
            if candidates_df.isLocal()
            else semi_join(candidates_df, keys_df, join_keys)
        )

    def _store(self, first: int, end: int, df: DataFrame) -> DataFrame:
        bucketed_df = df.select(
            *self.schema.names,
            self.buckets.address(),
            self.buckets.number().alias("bucket"),
        )
        return self.folder.store(
            _format_batch_range_name(first, end),
            bucketed_df,
            ["bucket"],
            [ADDRESS_COLUMN],
        ).drop("bucket", ADDRESS_COLUMN)

    def _folders(self, first: int, end: int, bucket_glob: str) -> list[str]:
        """List bucket paths matching ``bucket_glob`` in the fewest runs that cover batches ``[first, end)``."""
        folder, paths = self.folder, []
        while first < end:
            size = 1
            while first + (next_size := size * MERGED_AT_ONCE) <= end and folder.has(
                _format_batch_range_name(first, first + next_size)
            ):
                size = next_size
            paths += files.matching(
                folder.spark,
                folder.path,
                f"{_format_batch_range_name(first, first + size)}/bucket={bucket_glob}",
            )
            first += size
        return paths


class UpsertTable:
    """A merge-on-read table with one row per key, where ``merge`` combines rows that share a key.

    An upsert writes only its own rows, to a versioned directory whose name includes the batch name, and reads merge
    those directories. Once there are more than ``max_pending``, they are compacted into one directory in the next
    *tier*, which is compacted the same way. A row is therefore rewritten only once per tier, regardless of table size.
    With a ``partition_expr``, such as a month or a bucket, each partition is merged and compacted independently; the
    expression must depend only on the key. If the partitions are the ``searched_by`` buckets, their file layout is
    optimised for ``look_up``. Superseded directories are retained for readers that still use them.
    """

    def __init__(
        self,
        folder: ResultStore,
        schema: StructType,
        merge: MergeFunction,
        partition_expr: Column | None = None,
        max_pending: int = MAX_PENDING,
        searched_by: HashBuckets | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.merge = merge
        self.section = partition_expr
        self.max_pending = max_pending
        self.searched_by = searched_by
        self._sections_in = cache(
            lambda name: [""] if partition_expr is None else folder.folder(name).names()
        )

    def applied(self) -> list[str]:
        """Return the names of the applied batches, oldest first."""
        return [
            name.partition(".")[2]
            for name in self.folder.names()
            if not name.endswith(_COMPACTED_SUFFIX)
        ]

    def upsert(self, batch_name: str, df: DataFrame) -> bool:
        """Upsert a named batch with one row per key. Return False without reading ``df`` if it was already applied."""
        if not re.fullmatch(r"[\w.=-]+", batch_name):
            raise ValueError(
                f"A batch name may hold only letters, digits and _ . = -, unlike {batch_name!r}"
            )
        is_new = batch_name not in self.applied()
        if is_new:
            self._write(f".{batch_name}", df)
        tier = 0
        while self._rewrite(
            tier, self.max_pending, f"+tier{tier + 1}{_COMPACTED_SUFFIX}"
        ):
            tier += 1
        return is_new

    def compact(self) -> None:
        """Compact every partition that spans multiple directories into a single one."""
        self._rewrite(math.inf, 1, _COMPACTED_SUFFIX)

    def read(
        self, partitions: Iterable | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally from selected ``partitions``. ``predicate`` must depend only on the key."""
        return self._current([(partitions, predicate)])

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows found by the ``HashBuckets.lookups`` scans for ``keys_df``."""
        lookups = self.searched_by.lookups(keys_df) if self.applied() else []
        return (
            self._current(lookups)
            if lookups
            else _scan_parquet(self.folder, [], self.schema)
        )

    def rows_of(self, batch_name: str) -> DataFrame:
        """Read the rows written by an applied batch."""
        (name,) = (
            name for name in self.folder.names() if name.partition(".")[2] == batch_name
        )
        return self.folder.read(name, self.schema)

    def _current(
        self, scans: Sequence[tuple[Iterable | None, Column | None]]
    ) -> DataFrame:
        """Return the current rows for the given ``(partitions, predicate)`` scans.

        All scans share one merge. Separate merges would run in the same tasks, each with its own sort buffer.
        """
        parts_by_partition = self._live_parts()
        deduplicated_dfs = []
        pending_dfs = []
        for partitions, predicate in scans:
            selected = (
                parts_by_partition
                if partitions is None
                else {f"section={partition}" for partition in partitions}
            )
            live_parts = [
                list(parts)
                for partition, parts in parts_by_partition.items()
                if partition in selected
            ]
            deduplicated_dfs.append(
                self._versions(
                    [parts[0] for parts in live_parts if len(parts) == 1], predicate
                )
            )
            pending_dfs.append(
                self._versions(
                    [path for parts in live_parts if len(parts) > 1 for path in parts],
                    predicate,
                )
            )
        merged_df = self.merge(reduce(DataFrame.union, pending_dfs))
        return (
            reduce(DataFrame.union, deduplicated_dfs)
            .select(self.schema.names)
            .union(merged_df.select(self.schema.names))
        )

    def _live_parts(self) -> dict[str, dict[str, float]]:
        """Map each partition to its live (not superseded) directories and their compaction tiers."""
        parts_by_partition: dict[str, dict[str, float]] = {}
        for name in self.folder.names():
            new_tier = _get_compaction_tier(name)
            for partition in self._sections_in(name):
                retained = {
                    path: tier
                    for path, tier in parts_by_partition.get(partition, {}).items()
                    if new_tier <= tier and new_tier < math.inf
                }
                parts_by_partition[partition] = retained | {
                    f"{self.folder.path}/{name}/{partition}": new_tier
                }
        return parts_by_partition

    def _rewrite(self, max_tier: float, max_parts: int, suffix: str) -> bool:
        """Compact the directories up to ``max_tier`` in each partition that has more than ``max_parts`` of them.

        Return whether anything was compacted.
        """
        path_groups = (
            [path for path, tier in parts.items() if tier <= max_tier]
            for parts in self._live_parts().values()
        )
        paths_to_compact = [
            path for group in path_groups if len(group) > max_parts for path in group
        ]
        if paths_to_compact:
            self._write(suffix, self.merge(self._versions(paths_to_compact)))
        return bool(paths_to_compact)

    def _versions(self, paths: list[str], predicate: Column | None = None) -> DataFrame:
        return _scan_parquet(
            self.folder,
            paths,
            StructType([*self.schema, StructField(VERSION_COLUMN, LongType())]),
            predicate,
        )

    def _write(self, suffix: str, df: DataFrame) -> None:
        version = 1 + max((int(name[:10]) for name in self.folder.names()), default=0)
        name = f"{version:010d}{suffix}"
        df = df.select(
            *self.schema.names, F.lit(version).cast("long").alias(VERSION_COLUMN)
        )
        if self.section is None:
            self.folder.store(name, df)
        elif self.searched_by is None:
            self.folder.store(name, df.withColumn("section", self.section), ["section"])
        else:
            bucketed_df = df.select(
                "*", self.searched_by.address(), self.section.alias("section")
            )
            self.folder.store(name, bucketed_df, ["section"], [ADDRESS_COLUMN])


def _get_compaction_tier(name: str) -> float:
    """Parse the compaction tier from a directory name: 0 for a batch, infinity for a full compaction.

    A compacted directory supersedes earlier ones in lower tiers. A full compaction supersedes all earlier ones.
    """
    tier_match = re.search(r"\+tier(\d+)", name)
    return (
        int(tier_match[1])
        if tier_match
        else math.inf if name.endswith(_COMPACTED_SUFFIX) else 0
    )


def _format_batch_range_name(first: int, end: int) -> str:
    return f"batches-{first}-{end - 1}"


def _build_address_lookup(addresses: list[int]) -> BucketLookup:
    in_clauses = (
        f"{ADDRESS_COLUMN} IN ({', '.join(f'{address}L' for address in chunk)})"
        for chunk in _split_into_chunks(addresses, _KEYS_PER_LIST)
    )
    return BucketLookup(
        sorted({address >> _BUCKET_SHIFT_BITS for address in addresses}),
        F.expr(" OR ".join(in_clauses)),
    )


def _split_into_chunks(values: list, size: int) -> list[list]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _scan_parquet(
    folder: ResultStore,
    paths: list[str],
    schema: StructType,
    predicate: Column | None = None,
) -> DataFrame:
    if not paths:
        return create_local_dataframe(folder.spark, [], schema)
    df = folder.spark.read.schema(
        StructType([*schema, StructField(ADDRESS_COLUMN, LongType())])
    ).parquet(*paths)
    return (df if predicate is None else df.where(predicate)).select(schema.names)
