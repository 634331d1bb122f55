"""Audit of corpus filters: what each removes and how much it overlaps with the others, for every filter order.

A document's *mask* has a bit set for each filter it fails. The last filter is exact deduplication, which a document
fails if another with a smaller id has the same text. Masks can therefore change until the corpus is complete, so the
audit runs as a stateful stream, keyed by text, that tracks the minimum id seen. When a smaller id arrives, the previous
document's mask is retracted from the *counters* (document counts by part, mask and labels) and re-added as a duplicate.
The whole report is derived from these few counters, so it can be updated incrementally without rereading any text.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.session import apply_default_settings
from wardlens.sources.incremental import AppendTable
from wardlens.sources.results import ResultStore
from wardlens.streaming.batches import process_available_batches

# The report has one row per filter order and step: 35,280 rows per part with seven filters.
MAX_FILTERS = 7
COMBINE_BUFFER_ROWS = 500_000

_COUNTER_KEY_COLUMNS = ("part", "mask", "good", "toxic")
_COUNTER_KEY_SCHEMA = "part string, mask int, good boolean, toxic boolean"
_CANDIDATE_SCHEMA = f"digest binary, doc_id long, {_COUNTER_KEY_SCHEMA}, n long"
_MAX_DOC_ID = 2**63 - 1
# Disable RocksDB preallocation, which reserves megabytes of disk for every state partition regardless of its size.
_STATE_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


def standard_filters() -> dict[str, Column]:
    """Return failure conditions on ``text`` and ``words``: short (A), repetitive (B), excess uppercase (C), markup (D)."""
    n_words = F.size("words").cast("long")
    n_uppercase = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 80 * n_words,
        "C": 10 * n_uppercase > F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    output_dir: str | None = None,
    filters: Mapping[str, Column] | None = None,
    duplicate: str = "E",
) -> DataFrame:
    """Process all available documents in a stream and return the cumulative ``build_filter_order_report`` result.

    ``filters`` maps names to failure conditions on the columns ``text`` and ``words`` (the text split on ASCII
    whitespace), and ``duplicate`` names the additional exact-deduplication filter. A document's part is its ``lang``.
    Each micro-batch's counter deltas are written to ``changes`` under ``output_dir``. Rerunning with the same directory
    reads only new files, even after an interruption; documents keep the labels they had when first processed.

    Null text is treated as empty, a null ``lang`` maps to the part '', and a null condition counts as a pass. Text is
    never truncated. Null ids sort last; rows with the same id and text are all counted and are not duplicates of each
    other. A document is good or toxic if any of its rows in ``labels`` marks it so. Extra columns are ignored, and
    empty input returns no rows.
    """
    filters = standard_filters() if filters is None else filters
    filter_names = [*filters, duplicate]
    if len(set(filter_names)) < len(filter_names) or len(filter_names) > MAX_FILTERS:
        raise ValueError(
            f"An audit takes up to {MAX_FILTERS} filters with distinct names"
        )
    spark = apply_default_settings(documents.sparkSession, _STATE_SETTINGS)
    results = ResultStore.open(
        spark,
        output_dir,
        job="filter audit",
        names=filter_names,
        filters=list(filters.values()),
    )
    changelog = AppendTable(
        results.folder("changes"),
        StructType.fromDDL(f"{_COUNTER_KEY_SCHEMA}, added long, retracted long"),
    )

    def write_batch(deltas: DataFrame, batch_id: int) -> None:
        totals = deltas.groupBy(*_COUNTER_KEY_COLUMNS).agg(
            F.sum("added").alias("added"), F.sum("retracted").alias("retracted")
        )
        if changelog.has(batch_id):
            # The deltas are already written, but Spark commits the batch's state only if they are computed.
            totals.write.format("noop").mode("append").save()
        else:
            changelog.append(batch_id, totals)

    duplicate_bit = 1 << len(filters)
    process_available_batches(
        _compute_counter_deltas(
            _build_dedup_candidates(documents, labels, filters, duplicate_bit),
            duplicate_bit,
        ),
        write_batch,
        results,
        mode="update",
    )
    counters = (
        changelog.read()
        .groupBy(*_COUNTER_KEY_COLUMNS)
        .agg(F.sum(F.col("added") - F.col("retracted")).alias("n"))
    )
    return build_filter_order_report(counters, filter_names)


def build_filter_order_report(
    counters: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and 1-based ``step``:

    - ``kept``: remaining after this step;
    - ``removed``: dropped by this step, of which ``good_lost`` are labelled good and ``toxic_lost`` toxic;
    - ``redundant``: failing this step's ``filter``, but removed earlier;
    - ``unique_fails``: failing only this filter;
    - ``shapley``: this filter's ``removed`` summed over all orders, i.e. its Shapley value times the number of orders.

    ``counters`` has the document count ``n`` per ``part``, ``mask``, ``good`` and ``toxic``. ``filter_names`` lists
    the filters in mask bit order.
    """
    bits = {name: 1 << index for index, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": index + 1,
            "filter": name,
            "bit": bits[name],
            "earlier": earlier_mask,
        }
        for order in itertools.permutations(filter_names)
        for index, (name, earlier_mask) in enumerate(
            zip(order, itertools.accumulate(map(bits.get, order), initial=0))
        )
    ]
    steps_schema = "array<struct<filter_order string, step int, filter string, bit int, earlier int>>"
    fails = F.expr("(mask & bit) != 0")
    passed_earlier = F.expr("(mask & earlier) = 0")
    conditions = {
        "kept": passed_earlier & ~fails,
        "removed": passed_earlier & fails,
        "redundant": ~passed_earlier & fails,
        "unique_fails": F.col("mask") == F.col("bit"),
        "good_lost": passed_earlier & fails & F.col("good"),
        "toxic_lost": passed_earlier & fails & F.col("toxic"),
    }
    return (
        counters.select(
            "*", F.inline(F.from_json(F.lit(json.dumps(steps)), steps_schema))
        )
        .groupBy("part", "filter_order", "step", "filter")
        .agg(
            *(
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
        )
        .select("part", "filter_order", "step", *conditions, "shapley", "filter")
    )


def _build_dedup_candidates(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    duplicate_bit: int,
) -> DataFrame:
    """Convert a batch's documents to deduplication candidates keyed by text digest, so no text is shuffled.

    Candidates are pre-aggregated in each task and again after the shuffle, so a heavily duplicated text adds only a
    few rows to the state store.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = documents.select("doc_id", "lang", text.alias("text"))
    tokenized = tokenized.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    )
    mask = sum(
        (
            F.when(fails, 1 << index).otherwise(0)
            for index, fails in enumerate(filters.values())
        ),
        F.lit(0),
    )
    flagged = tokenized.select(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
    )
    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(
            F.bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        )
    )
    labelled = flagged.join(doc_labels, "doc_id", "left").fillna(
        False, list(label_conditions)
    )
    doc_id = F.coalesce("doc_id", F.lit(_MAX_DOC_ID)).alias("doc_id")

    def pre_aggregate(df: DataFrame, drop_digest: bool) -> DataFrame:
        def combine_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _coalesce_batches(batches):
                yield from _combine_candidates(
                    chunk, duplicate_bit, drop_digest
                ).to_batches()

        return df.mapInArrow(combine_partition, _CANDIDATE_SCHEMA)

    candidates = labelled.select(
        "digest", doc_id, *_COUNTER_KEY_COLUMNS, F.lit(1).cast("long").alias("n")
    )
    # Row order is nondeterministic after the shuffle. Keep the digest so that a retried task routes each row the same way.
    return pre_aggregate(
        pre_aggregate(candidates, drop_digest=True).repartition(_state_key()),
        drop_digest=False,
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= COMBINE_BUFFER_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _combine_candidates(
    candidates: pa.Table, duplicate_bit: int, drop_digest: bool
) -> pa.Table:
    """Sum candidate counts. Rows sharing a digest with a smaller id are definite duplicates, so their ids are dropped."""
    digest_codes = pc.dictionary_encode(
        candidates["digest"].combine_chunks(), "encode"
    ).indices.to_numpy()
    ids = candidates["doc_id"].to_numpy()
    min_ids = np.full(len(candidates), _MAX_DOC_ID)
    np.minimum.at(min_ids, digest_codes, ids)
    is_duplicate = ids > min_ids[digest_codes]
    columns = dict(zip(candidates.column_names, candidates.columns)) | {
        "digest": pc.if_else(is_duplicate & drop_digest, None, candidates["digest"]),
        "doc_id": np.where(is_duplicate, _MAX_DOC_ID, ids),
        "mask": candidates["mask"].to_numpy() | is_duplicate * np.int32(duplicate_bit),
    }
    aggregated = (
        pa.table(columns)
        .group_by(["digest", "doc_id", *_COUNTER_KEY_COLUMNS], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return aggregated.rename_columns({"n_sum": "n"}).select(candidates.column_names)


def _compute_counter_deltas(candidates: DataFrame, duplicate_bit: int) -> DataFrame:
    """Compute the counts that each micro-batch has ``added`` to and ``retracted`` from the counters.

    The state for a text holds its aggregated candidates from every batch it appeared in, tagged with the batch
    timestamp. Only keys present in the current batch are read from the state store.
    """
    previous_candidates = F.filter(
        "claims", lambda candidate: candidate["batch"] != F.col("now")
    )
    state_df = (
        candidates.withColumn("batch", F.current_timestamp())
        .groupBy(_state_key().alias("text"))
        .agg(
            F.collect_list(
                F.struct("batch", "doc_id", *_COUNTER_KEY_COLUMNS, "n")
            ).alias("claims")
        )
        .withColumn("now", F.current_timestamp())
        .withColumns(
            {
                "lowest": F.array_min("claims.doc_id"),
                "former": F.array_min(previous_candidates["doc_id"]),
            }
        )
        .select("now", "lowest", "former", F.inline("claims"))
    )
    is_new = F.col("batch") == F.col("now")
    is_duplicate = F.col("doc_id") > F.col("lowest")
    is_superseded = is_duplicate & (F.col("doc_id") == F.col("former"))
    mask = F.col("mask")
    n = F.col("n")
    zero = F.lit(0).cast("long")
    addition = _delta_struct(
        F.when(is_duplicate, mask.bitwiseOR(duplicate_bit)).otherwise(mask),
        added=n,
        retracted=zero,
    )
    retraction = _delta_struct(mask, added=zero, retracted=n)
    deltas = F.when(is_new, F.array(addition)).when(
        is_superseded, F.array(retraction, addition)
    )
    return state_df.select("part", "good", "toxic", F.inline(deltas))


def _delta_struct(mask: Column, added: Column, retracted: Column) -> Column:
    return F.struct(
        mask.alias("mask"), added.alias("added"), retracted.alias("retracted")
    )


def _state_key() -> Column:
    """Return the text digest, falling back to the counter key for duplicates whose digest was dropped."""
    return F.coalesce("digest", F.concat_ws(" ", *_COUNTER_KEY_COLUMNS).cast("binary"))
