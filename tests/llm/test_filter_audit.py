"""Tests for the streaming filter audit against a batch reference that applies the filters in every order."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.made_up import generate_text
from tests.support import assert_same_rows, rows, stopped_at, snapshot_data_files
from wardlens.llm.corpus import stream_documents
from wardlens.llm.filter_audit import audit_filters
from wardlens.session import create_local_dataframe

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN_TEXT = " ".join(f"w{i}" for i in range(100))


def write_input_batch(input_dir, batch_id: int, documents: list[tuple]) -> None:
    """Write (doc_id, text, lang) rows to a Parquet file. Its mtime is set so that files are read in batch ID order."""
    string_columns = [
        "text",
        "lang",
        *CONFLICTING_COLUMN_NAMES,
        "words",
        "part",
        "mask",
        "digest",
        "n",
    ]
    schema = pa.schema(
        [("doc_id", pa.int64()), *((name, pa.string()) for name in string_columns)]
    )
    path = input_dir / "documents.parquet" / f"{batch_id}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in documents], schema
        ),
        path,
    )
    os.utime(path, (1e9 + batch_id,) * 2)


def test_out_of_order_edge_case_documents_match_reference(spark, odd_rows, tmp_path):
    rng = random.Random(0)
    edge_cases = [
        CLEAN_TEXT,
        CLEAN_TEXT[3:],
        CLEAN_TEXT + " w0" * 25,
        CLEAN_TEXT + " w0" * 26,
        CLEAN_TEXT.upper(),
        CLEAN_TEXT + "|",
        "A" + "é" * 9,
    ]
    texts = [
        *edge_cases,
        CLEAN_TEXT.replace(" ", "\x0b"),
        CLEAN_TEXT.replace(" ", "\xa0"),
        *(generate_text(i, 150) for i in range(9)),
    ]
    duplicates = [(rng.randrange(20, 90), rng.choice(texts)) for _ in range(120)]
    documents = [
        (*row, rng.choice(["en", "fr", "", None]))
        for row in odd_rows + duplicates + [(19, CLEAN_TEXT)] * 4
    ]
    labels = [
        (
            rng.choice([None, *range(90)]),
            rng.choice([0, 1, None]),
            rng.choice([0, 1, 2]),
        )
        for _ in range(90)
    ]
    rng.shuffle(documents)
    for batch_id in range(3):
        write_input_batch(tmp_path, batch_id, documents[batch_id::3])
    report = audit_filters(
        stream_documents(spark, str(tmp_path)),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert_same_rows(report, plain.filter_audit(documents, labels))


@pytest.mark.parametrize("after", [False, True])
def test_late_duplicates_with_smaller_ids_retract_masks_across_restarts(
    spark, tmp_path, after
):
    labels = [(30, 1, 0), (20, 0, 1)]
    batches = [
        [(30, CLEAN_TEXT, "en")],
        [(20, CLEAN_TEXT, "fr")],
        [(10, CLEAN_TEXT, "fr")],
    ]

    def run_audit():
        stream = stream_documents(spark, str(tmp_path))
        return audit_filters(
            stream,
            create_local_dataframe(spark, labels, LABELS_SCHEMA),
            str(tmp_path / "audit"),
        )

    write_input_batch(tmp_path, 0, batches[0])
    assert_same_rows(run_audit(), plain.filter_audit(batches[0], labels))
    committed_files = snapshot_data_files(tmp_path / "audit")
    for batch_id in (1, 2):
        write_input_batch(tmp_path, batch_id, batches[batch_id])
    with stopped_at("batch=1", after):
        run_audit()
    assert_same_rows(run_audit(), plain.filter_audit(sum(batches, []), labels))
    assert committed_files < snapshot_data_files(tmp_path / "audit")
    retractions = spark.read.parquet(f"{tmp_path}/audit/changes").where("retracted > 0")
    assert rows(retractions.select("batch", "part", "mask", "retracted")) == [
        (1, "en", 0, 1),
        (2, "fr", 0, 1),
    ]


def test_state_store_stays_small_with_many_duplicates(spark, tmp_path):
    duplicates = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS doc_id", "'same' AS text", "'en' AS lang"
    )
    duplicates.write.parquet(f"{tmp_path}/documents.parquet")
    stream = stream_documents(spark, str(tmp_path), n_batches=1)
    empty_labels = create_local_dataframe(spark, [], LABELS_SCHEMA)
    report = audit_filters(
        stream,
        empty_labels,
        f"{tmp_path}/audit",
        {"L": F.length("text") > 9},
        duplicate="X",
    )
    expected = [
        ("LX", 1, 20_000, 0),
        ("LX", 2, 1, 39_998),
        ("XL", 1, 1, 39_998),
        ("XL", 2, 1, 0),
    ]
    assert rows(report.select("filter_order", "step", "kept", "shapley")) == expected
    state = spark.read.format("statestore").load(f"{tmp_path}/audit/_progress")
    assert (
        state.count() == 2
        and state.agg(F.max(F.length(F.to_json("value")))).first()[0] < 1000
    )


def test_handles_empty_input_and_rejects_duplicate_filter_names(spark, tmp_path):
    write_input_batch(tmp_path, 0, [])
    stream = stream_documents(spark, str(tmp_path))
    empty_labels = create_local_dataframe(spark, [], LABELS_SCHEMA)
    assert audit_filters(stream, empty_labels).collect() == []
    with pytest.raises(ValueError, match="distinct names"):
        audit_filters(stream, empty_labels, duplicate="A")
