"""Output directories with atomic table writes, so that an interrupted job can resume."""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.functions.numeric import quoted
from wardlens.session import (
    new_checkpoint_path,
    run_concurrently,
    create_local_dataframe,
)
from wardlens.sources import files

# By default Parquet buffers 100 rows before its first page size check, and a single row can be several megabytes.
_DEFAULT_WRITE_OPTIONS = {"parquet.page.size.row.check.min": 1}
# Small pages without dictionary encoding allow point lookups in a sorted file. The reader loads the full page index
# of each matching row group, so row groups are kept small too.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 100,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
}

log = logging.getLogger(__name__)


class ResultStore:
    """A directory of write-once Parquet tables.

    Each table is written to a hidden staging path and committed by renaming it, which requires a file system with
    atomic directory renames. Nothing is overwritten or deleted: a job resumes simply by reading existing tables
    instead of rebuilding them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str | None, **settings
    ) -> ResultStore:
        """Open the store at ``output_dir``, or a new one in the shared checkpoint directory if it is None.

        ``settings`` are the parameters that determine the job's results. Raise ``ValueError`` if the store was
        created with different settings, since resuming would mix the output of two different runs.
        """
        if output_dir is None:
            return cls(spark, new_checkpoint_path(spark, "results"))
        results = cls(spark, output_dir)
        if "input" in settings:
            settings["input"] = str(settings["input"]).rstrip("/")
        requested_settings = json.dumps(settings, sort_keys=True, default=str)
        settings_df = results.table(
            "settings",
            lambda: create_local_dataframe(
                spark, [(requested_settings,)], "settings string"
            ),
        )
        stored_settings = settings_df.first().settings
        if stored_settings != requested_settings:
            raise ValueError(
                f"{output_dir} holds results for {stored_settings}; use a new folder for {requested_settings}"
            )
        return results

    def folder(self, name: str) -> ResultStore:
        """Return a store for the subdirectory ``name``."""
        return ResultStore(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """List the committed tables and subdirectories, sorted by name."""
        return files.list_visible_names(self.spark, self.path)

    def has(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return files.exists(self.spark, f"{self.path}/{name}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a committed table. Pass ``schema`` to skip schema inference."""
        path = f"{self.path}/{name}"
        if schema is None:
            return self.spark.read.parquet(path)
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*map(quoted, schema.names))
        )

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` unless the table already exists, and return the stored copy.

        Rows are first rebalanced by ``partition_by``, using as many tasks as each partition's size requires,
        to avoid every task writing a file to every partition. ``sort_by`` sorts the rows within each file
        and optimises the file layout for point lookups on those columns.
        """
        if not self.has(name):
            if partition_by:
                df = df.hint("rebalance", *partition_by).sortWithinPartitions(
                    *partition_by, *sort_by
                )
            elif df.isLocal():
                # Local data, such as model weights, would otherwise be split into one file per core.
                df = df.coalesce(1)
            staging_path = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
            options = _DEFAULT_WRITE_OPTIONS | (
                _LOOKUP_WRITE_OPTIONS if sort_by else {}
            )
            df.write.options(**options).partitionBy(list(partition_by)).parquet(
                staging_path
            )
            files.rename(self.spark, staging_path, f"{self.path}/{name}")
            log.info("Stored %s/%s", self.path, name)
        return self.read(name, df.schema)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists; otherwise call ``build`` and store the result."""
        return self.read(name) if self.has(name) else self.store(name, build())

    def tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Read or build several independent tables concurrently. See ``table``."""
        steps = [partial(self.table, name, build) for name, build in builders.items()]
        return dict(zip(builders, run_concurrently(self.spark, steps)))


def table_name(text: str) -> str:
    """Build a safe directory name from ``text``: a truncated slug plus a hash to avoid collisions."""
    slug = "-".join(re.findall("[A-Za-z0-9]+", text))[:60]
    return f"{slug}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def work_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory, for reuse with column and partition pruning."""
    return ResultStore.open(df.sparkSession, None).store("table", df, partition_by)
