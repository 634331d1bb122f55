"""Tests for Parquet and CSV readers, catalog publishing, and the persisted tables that jobs resume from."""

import csv
import gzip
import math
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    stopped_at,
    snapshot_data_files,
)
from wardlens.operators.metrics import evaluate
from wardlens.plans.hypertension.features import vital_feature_matrix
from wardlens.plans.mortality import tabular
from wardlens.plans.mortality.study import mortality_study_run
from wardlens.plans.review.audit import record_tables_load
from wardlens.plans.review.reports import measurement_range
from wardlens.session import (
    QUERY_SETTINGS,
    new_checkpoint_path,
    get_checkpoint_dir,
    create_local_dataframe,
)
from wardlens.sources import incremental
from wardlens.sources.catalog import publish_tables
from wardlens.sources.csv import MISSING_MARKERS, read_csv
from wardlens.sources.extracts import load_chart_extracts, load_note_extract
from wardlens.sources.incremental import (
    HashBuckets,
    HistoryTable,
    UpsertTable,
    keep_latest_by,
)
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import SchemaError
from wardlens.sources.tables import read_stop_words, read_table
from wardlens.streaming.tables import open_table

PAGE_ROWS = 100


def write_csv(path, records, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(records)


def export_table_to_csv(data_dir, table_name, path, ending="\n"):
    source = pq.read_table(f"{data_dir}/{table_name}.parquet")
    write_csv(path, [source.column_names, *rows(source)], ending)
    return rows(source)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_notes_round_trip_through_gzip_csv(spark, odd_dir, tmp_path, ending):
    notes = export_table_to_csv(
        odd_dir, "adult_notes", tmp_path / "in/adult_notes.gz", ending
    )
    splits = {1: "train", 0: "test"}
    expected = [
        (*n[:4], None if n[4] in MISSING_MARKERS else n[4], splits.get(n[2], "neither"))
        for n in notes
    ]
    for _ in range(2):
        assert (
            rows(load_note_extract(spark, tmp_path / "in", tmp_path / "out"))
            == expected
        )
    assert ResultStore(spark, tmp_path / "out/notes").names() == [
        "split=neither",
        "split=test",
        "split=train",
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_edge_case_strings_round_trip_through_csv(spark, tmp_path, ending):
    # Synthetic strings covering CSV parsing edge cases.
    texts = [
        '"',
        '""',
        '","',
        '\\"',
        "\r",
        "\r\n",
        "a\n1,2,3,4,b",
        ' "a" ',
        "NA ",
        'a"\0b',
        "\ufeffa",
    ]
    texts.append("long, " * 200_000)
    header = ("note_id", "icustay_id", "train", "mort_icu", "chartext")
    records = [header, *((i, 1, 1, 1, text) for i, text in enumerate(texts))]
    write_csv(tmp_path / "adult_notes.csv.gz", records, ending)
    assert rows(read_table(spark, tmp_path, "adult_notes")) == records[1:]


def test_readings_are_partitioned_by_item_or_quarantined(spark, odd_dir, tmp_path):
    charts = export_table_to_csv(
        odd_dir, "hypertension_charts", tmp_path / "in/hypertension_charts.csv.gz"
    )
    export_table_to_csv(
        odd_dir,
        "hypertension_patients",
        tmp_path / "in/hypertension_patients.gz",
        "\r\n",
    )
    for _ in range(2):
        loaded_df = load_chart_extracts(spark, tmp_path / "in", tmp_path / "out")
        assert_same_rows(loaded_df, load_chart_extracts(spark, odd_dir))
    assert (tmp_path / "out/readings/itemid=220045").is_dir()
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == sum(
        None in row[:2] for row in charts
    )
    assert_same_rows(
        vital_feature_matrix(spark, tmp_path / "in"),
        vital_feature_matrix(spark, odd_dir),
    )


def test_study_runs_on_raw_extracts_without_note_ids_or_stop_words(
    spark, sample_dir, tmp_path
):
    notes = pq.read_table(f"{sample_dir}/adult_notes.parquet").drop_columns("note_id")
    write_csv(tmp_path / "adult_notes.gz", [notes.column_names, *rows(notes)])
    export_table_to_csv(sample_dir, "adult_icu", tmp_path / "adult_icu.gz")
    assert read_stop_words(spark, tmp_path) == read_stop_words(spark, sample_dir)
    assert_same_rows(
        mortality_study_run(spark, tmp_path), mortality_study_run(spark, sample_dir)
    )


@pytest.mark.parametrize("form", ["csv", "wider parquet"])
def test_stay_jobs_plan_and_run_when_every_column_is_converted(
    spark, odd_dir, tmp_path, form
):
    if form == "csv":
        export_table_to_csv(odd_dir, "adult_icu", tmp_path / "adult_icu.gz")
    else:
        stays = pq.read_table(f"{odd_dir}/adult_icu.parquet")
        upcast = [
            column.cast(pa.int64()) if column.type == pa.int32() else column
            for column in stays.columns
        ]
        pq.write_table(
            pa.table(upcast, [name.upper() for name in stays.column_names]),
            tmp_path / "adult_icu.parquet",
        )

    def score_and_evaluate(spark, data_dir):
        stays_df = read_table(spark, data_dir, "adult_icu")
        scored_df = tabular.score_stays(
            stays_df, tabular.stay_model_table(spark, data_dir)
        ).join(stays_df, "icustay_id")
        return evaluate(scored_df, ["admtype_emergency"], "mort_icu")

    for job in (
        score_and_evaluate,
        tabular.subgroup_evaluation,
        tabular.regularisation_cross_validation,
    ):
        assert_same_rows(job(spark, tmp_path), job(spark, odd_dir))


def test_csv_header_allows_different_order_case_and_extra_columns(spark, tmp_path):
    records = [("", "Hypertension", "TRAIN", "hadm_id"), (0, "1.0", "NA", 2**53 + 1)]
    write_csv(tmp_path / "hypertension_patients.gz", records)
    assert rows(read_table(spark, tmp_path, "hypertension_patients")) == [
        (2**53 + 1, None, 1)
    ]


@pytest.mark.parametrize(
    "name", ["hypertension_charts.csv", "hypertension_charts.csv.gz"]
)
def test_multiline_extra_column_does_not_add_rows(spark, tmp_path, name):
    # Synthetic comment whose second line looks like a CSV record.
    comment = "first line\n2,220045,2205-01-01 00:00:00,99.0,second line"
    content = f'hadm_id,itemid,charttime,valuenum,"Comment"\r\n1,7,,80,"{comment}"\r\n2,7,,NA,plain\r\n'.encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    assert rows(read_table(spark, tmp_path, "hypertension_charts")) == [
        (1, 7, None, 80.0),
        (2, 7, None, None),
    ]
    all_columns_df = read_table(
        spark, tmp_path, "hypertension_charts", keep_further=True
    )
    assert rows(all_columns_df.select("hadm_id", "comment")) == [
        (1, comment),
        (2, "plain"),
    ]


def test_missing_markers_parse_as_null_for_all_column_types(spark, tmp_path):
    header = ("HADM_ID", "ITEMID", "CHARTTIME", "VALUENUM", "NOTE")
    write_csv(
        tmp_path / "hypertension_charts.gz",
        [header, *([marker] * 5 for marker in MISSING_MARKERS)],
    )
    assert (
        rows(read_table(spark, tmp_path, "hypertension_charts", keep_further=True))
        == [(None,) * 5] * 8
    )


@pytest.mark.parametrize("place", range(4))
def test_rejects_unparseable_value_for_all_column_types(spark, tmp_path, place):
    header = ("hadm_id", "itemid", "charttime", "valuenum")
    write_csv(
        tmp_path / "hypertension_charts.gz",
        [header, ["yes" if i == place else "NULL" for i in range(4)]],
    )
    with pytest.raises(Exception, match=f"{header[place]} must be"):
        read_table(spark, tmp_path, "hypertension_charts").collect()


@pytest.mark.parametrize(
    ("kind", "malformed"),
    [
        (
            "double",
            ["98.6F", "5d", "0x1p3", "1,5", "1e", ".", " 5", "NAN", "infinit", "٣"],
        ),
        ("int", ["1.5", "1.", "1e3", "7L", "5\n", "2147483648"]),
        (
            "timestamp_ntz",
            [
                "1430",
                "2205-01",
                "14:30",
                "2205-01-01 10:00:00+05:00",
                "2205-01-01T10:00:00Z",
            ],
        ),
        (
            "timestamp_ntz",
            [
                "2205-01-01 10",
                "2205-01-01 10:00 UTC",
                "2205-02-30 10:00:00",
                "2205-01-01 25:00",
            ],
        ),
        ("date", ["2205", "2205-01-01 junk"]),
        ("boolean", ["y"]),
    ],
)
def test_rejects_malformed_values_instead_of_coercing(spark, tmp_path, kind, malformed):
    # The values are synthetic and deliberately malformed.
    for i, value in enumerate(malformed):
        write_csv(tmp_path / f"{i}.gz", [("id", "value"), (1, value)])
        with pytest.raises(Exception, match=f"value must be {kind}, such as"):
            read_csv(
                spark, tmp_path / f"{i}.gz", StructType.fromDDL(f"id int, value {kind}")
            ).collect()


@pytest.mark.parametrize(
    ("kind", "spellings"),
    [
        (
            "double",
            {
                "-.5E+1": -5.0,
                "7.": 7.0,
                "inf": math.inf,
                "+Inf": math.inf,
                "-Infinity": -math.inf,
                "NA": None,
            },
        ),
        (
            "bigint",
            {"1.0": 1, "-3.000": -3, "+007": 7, "9223372036854775807.0": 2**63 - 1},
        ),
        (
            "timestamp_ntz",
            {
                "2205-03-10": datetime(2205, 3, 10),
                "2205-03-10T02:30": datetime(2205, 3, 10, 2, 30),
            },
        ),
        (
            "timestamp_ntz",
            {"2205-03-10 02:30:01.000002": datetime(2205, 3, 10, 2, 30, 1, 2)},
        ),
        ("boolean", {"True": True, "0": False}),
    ],
)
def test_parses_common_literal_formats(spark, tmp_path, kind, spellings):
    write_csv(tmp_path / "values.gz", [("id", "value"), *enumerate(spellings)])
    loaded_df = read_csv(
        spark, tmp_path / "values.gz", StructType.fromDDL(f"id int, value {kind}")
    )
    assert rows(loaded_df) == list(enumerate(spellings.values()))


def test_rejects_unsupported_csv_column_type(spark, tmp_path):
    write_csv(tmp_path / "values.gz", [("value",), (1,)])
    with pytest.raises(SchemaError, match="CSV cannot hold"):
        read_csv(spark, tmp_path / "values.gz", StructType.fromDDL("value array<int>"))


def test_schema_inference_uses_all_rows(spark, tmp_path):
    header = ("", "Whole", "too big", "x.y", "nothing", "almost", "time")
    typical_row = (0, "+007", 1, 2, "NA", 3, "2205-01-01")
    last_row = (1, "N/A", 2**63, "-.5e1", "", "3\n", "null")
    write_csv(tmp_path / "unknown.csv.gz", [header, *[typical_row] * 3000, last_row])
    df = read_csv(spark, tmp_path / "unknown.csv.gz")
    assert df.columns == ["_c0", *header[1:]]
    assert [dtype for _, dtype in df.dtypes] == ["bigint"] * 2 + ["double"] * 3 + [
        "string"
    ] * 2
    assert rows(df)[-2:] == [
        (0, 7, 1.0, 2.0, None, "3", "2205-01-01"),
        (1, None, 2.0**63, -5.0, None, "3\n", None),
    ]


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ([[("hadm_id", "train"), (1, 1)]], "lacks required column.*hypertension"),
        (
            [
                [("hadm_id", "train", "hypertension"), *[(1, 1, 1)] * 9],
                [("hadm_id", "train"), (1, 1)],
            ],
            "header|lacks",
        ),
        ([[("hadm_id", "train", "hypertension"), (1, "yes", 1)]], "train must be int"),
        ([[("hadm_id", "train", "hypertension"), (1, "0.5", 1)]], "train must be int"),
    ],
)
def test_rejects_csv_that_violates_schema(spark, tmp_path, files, message):
    for i, records in enumerate(files):
        write_csv(tmp_path / f"hypertension_patients.csv.gz/{i}.csv.gz", records)
    with pytest.raises(Exception, match=message):
        read_table(spark, tmp_path, "hypertension_patients").collect()


def test_parquet_is_validated_against_declared_schema(spark, tmp_path):
    def write_and_read(**columns):
        data_dir = tmp_path / str(len(list(tmp_path.iterdir())))
        data_dir.mkdir()
        pq.write_table(pa.table(columns), data_dir / "hypertension_patients.parquet")
        return read_table(spark, data_dir, "hypertension_patients")

    converted_df = write_and_read(
        extra=["x"], Hypertension=[1], train=pa.array([0], pa.int8()), hadm_id=[7]
    )
    assert rows(converted_df) == [(7, 0, 1)]
    assert converted_df.dtypes == [
        ("hadm_id", "bigint"),
        ("train", "int"),
        ("hypertension", "int"),
    ]
    with pytest.raises(SchemaError, match="train, hypertension"):
        write_and_read(hadm_id=[1])
    with pytest.raises(SchemaError, match="train is string, not int"):
        write_and_read(hadm_id=[1], train=["1"], hypertension=[1])
    with pytest.raises(FileNotFoundError, match="adult_icu"):
        read_table(spark, tmp_path, "adult_icu")


def test_utc_timestamps_are_not_shifted_by_session_time_zone(spark, tmp_path):
    dob = pa.array([datetime(2150, 1, 1)], pa.timestamp("us", "UTC"))
    patients = pa.table({"subject_id": [1], "gender": ["F"], "dob": dob, "dod": dob})
    pq.write_table(patients, tmp_path / "patients.parquet")
    assert read_table(spark, tmp_path, "patients").first().dob == datetime(2150, 1, 1)


def test_republishing_overwrites_tables(spark, odd_dir, empty_dir, tmp_path):
    assert {row[2:] for row in rows(record_tables_load(spark, empty_dir, "ward"))} == {
        (0, 0, 0)
    }
    for _ in range(2):
        assert record_tables_load(spark, odd_dir, "ward").count() == 11
        assert_same_rows(
            spark.sql("SELECT * FROM ward.chartevents"),
            run_sql(odd_dir, "FROM chartevents"),
        )
    assert_same_rows(
        measurement_range(spark, "catalog:ward"), measurement_range(spark, odd_dir)
    )
    patients = export_table_to_csv(odd_dir, "patients", tmp_path / "patients.csv.gz")
    publish_tables(spark, tmp_path, ["patients"], "ward")
    assert rows(spark.table("ward.patients")) == patients


@pytest.mark.parametrize("output", [None, "published"])
def test_converted_tables_are_published_with_all_columns_outside_checkpoint_dir(
    spark, tmp_path, output
):
    write_csv(
        tmp_path / "patients.gz",
        [("subject_id", "gender", "dob", "dod", "Ward"), (1, "F", "", "", "007")],
    )
    columns = {"Flag": [True], "hadm_id": [7], "train": [1], "hypertension": [0]}
    pq.write_table(pa.table(columns), tmp_path / "hypertension_patients.parquet")
    publish_tables(
        spark,
        tmp_path,
        ["patients", "hypertension_patients"],
        "lasting",
        output and tmp_path / output,
    )
    patients = spark.table("lasting.patients")
    labels = spark.table("lasting.hypertension_patients")
    assert rows(patients.select("subject_id", "ward")) == [(1, "007")] and rows(
        labels
    ) == [(7, 1, 0, True)]
    base_dir = (
        str(tmp_path / output)
        if output
        else spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    )
    paths = patients.inputFiles() + labels.inputFiles()
    assert paths and all(
        base_dir in path and get_checkpoint_dir(spark) not in path for path in paths
    )


def test_partitioned_write_creates_one_file_per_small_partition(spark, tmp_path):
    ResultStore(spark, tmp_path).store(
        "table",
        spark.range(0, 100, 1, 10).withColumn("part", F.col("id") % 3),
        ["part"],
    )
    assert len(snapshot_data_files(tmp_path)) == 3


def test_local_dataframe_is_written_as_one_file(spark, tmp_path):
    stored_df = ResultStore(spark, tmp_path).store(
        "table", create_local_dataframe(spark, [(i,) for i in range(50)], "id int")
    )
    assert (
        rows(stored_df) == [(i,) for i in range(50)]
        and len(snapshot_data_files(tmp_path)) == 1
    )


def test_history_lookup_prunes_to_one_bucket_in_few_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MERGED_AT_ONCE", 2)
    keys = spark.range(200)
    history = HistoryTable(
        ResultStore(spark, tmp_path),
        StructType.fromDDL("id long, day int"),
        HashBuckets("id", 8),
    )
    for batch_id in range(7):
        assert (
            len(
                history.append(
                    batch_id, keys.withColumn("day", F.lit(batch_id))
                ).inputFiles()
            )
            == 8
        )
    for before_batch, n_runs in {3: 2, 4: 1, 7: 3}.items():
        matched_df = history.matching(keys.where("id = 7"), ["id"], before_batch)
        assert (
            rows(matched_df) == [(7, day) for day in range(before_batch)]
            and len(matched_df.inputFiles()) == n_runs
        )


def count_scanned_rows(df, expected_count: int) -> int:
    """Check the result's row count and return the number of rows scanned. The plan must have no shuffles."""
    assert len(df.collect()) == expected_count
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_rows_scanned_for_scattered_keys_stay_bounded_as_history_grows_tenfold(
    spark, tmp_path
):
    def measure_lookup_scan(n_keys: int, n_lookup_keys: int = 500) -> int:
        history = HistoryTable(
            ResultStore(spark, tmp_path / str(n_keys)),
            StructType.fromDDL("id long"),
            HashBuckets("id", 8),
        )
        history.append(0, spark.range(n_keys))
        batch_df = spark.range(7, n_keys, n_keys // n_lookup_keys)
        assert rows(history.matching(batch_df, ["id"], 1)) == rows(batch_df)
        return count_scanned_rows(history.look_up(batch_df, 1), n_lookup_keys)

    assert (
        measure_lookup_scan(5_000_000)
        < 1.1 * measure_lookup_scan(500_000)
        <= 1.1 * 500 * PAGE_ROWS
    )
    assert measure_lookup_scan(5_000_000, n_lookup_keys=5000) <= 5000 * PAGE_ROWS


def test_lookup_scans_at_most_one_page_per_key_across_many_buckets(spark, tmp_path):
    buckets = HashBuckets("id", 40)
    schema = StructType.fromDDL("id long")
    batch_df = spark.range(0, 200_000, 2000)
    history = HistoryTable(ResultStore(spark, tmp_path / "history"), schema, buckets)
    table = UpsertTable(
        ResultStore(spark, tmp_path / "table"),
        schema,
        keep_latest_by("id"),
        buckets.number(),
        searched_by=buckets,
    )
    table.upsert("first", history.append(0, spark.range(200_000)))
    for lookup_df in (history.look_up(batch_df, 1), table.look_up(batch_df)):
        assert (
            len(lookup_df.inputFiles()) > 30
            and count_scanned_rows(lookup_df, 100) <= 100 * PAGE_ROWS
        )


@pytest.mark.parametrize("bound", ["KEYS_PER_SCAN", "MAX_LOOKUP_KEYS"])
def test_lookup_returns_each_row_once_regardless_of_key_batching(
    spark, tmp_path, monkeypatch, bound
):
    monkeypatch.setattr(incremental, bound, 3)
    buckets = HashBuckets("word", 2)
    schema = StructType.fromDDL("word string, day int")
    history = HistoryTable(ResultStore(spark, tmp_path / "history"), schema, buckets)
    table = UpsertTable(
        ResultStore(spark, tmp_path / "table"),
        schema,
        keep_latest_by("word"),
        buckets.number(),
        2,
        buckets,
    )
    daily_words = [[*"abcdefgh", "", None], [*"abci"], [*"ad"], [*"bj"]]
    for day, words in enumerate(daily_words):
        table.upsert(
            f"day{day}",
            history.append(
                day,
                create_local_dataframe(spark, [(word, day) for word in words], schema),
            ),
        )
    batch_df = create_local_dataframe(
        spark, [(word,) for word in [*"aabdeijz", "", None]], "word string"
    )
    expected = sorted(
        (word, day)
        for day, words in enumerate(daily_words)
        for word in words
        if word in [*"abdeij", ""]
    )
    assert rows(history.matching(batch_df, ["word"], len(daily_words))) == expected
    assert rows(table.look_up(batch_df).join(batch_df, "word", "left_semi")) == sorted(
        dict(expected).items()
    )
    assert (
        rows(history.matching(batch_df.limit(0), ["word"], len(daily_words)))
        == rows(table.look_up(batch_df.limit(0)))
        == []
    )


def test_multi_scan_lookup_shuffles_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "KEYS_PER_SCAN", 5)
    buckets = HashBuckets("id", 2)
    schema = StructType.fromDDL("id long, day int")
    table = UpsertTable(
        ResultStore(spark, tmp_path),
        schema,
        keep_latest_by("id"),
        buckets.number(),
        searched_by=buckets,
    )
    for day in range(2):
        table.upsert(
            f"day{day}", spark.range(20 * day, 60).withColumn("day", F.lit(day))
        )
    lookup_df = table.look_up(spark.range(40))
    assert (
        lookup_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert rows(lookup_df) == [(key, key // 20) for key in range(40)]


def test_upsert_rewrites_scale_with_batch_size_not_table_size(spark, tmp_path):
    table = UpsertTable(
        ResultStore(spark, tmp_path),
        StructType.fromDDL("id long, day int"),
        keep_latest_by("id"),
        max_pending=2,
    )
    for day in range(12):
        table.upsert(
            f"day{day}",
            spark.range(90 * day, 90 * day + 100).withColumn("day", F.lit(day)),
        )
    rewritten = [
        (path.name[11:], spark.read.parquet(str(path)).count())
        for path in sorted(tmp_path.glob("*merged"))
    ]
    assert rewritten == [
        *[("tier1+merged", 280)] * 3,
        ("tier2+merged", 820),
        ("tier1+merged", 280),
    ]
    assert rows(table.read()) == [(key, min(key // 90, 11)) for key in range(1090)]


def test_compaction_skips_unchanged_buckets(spark, tmp_path):
    table = open_table(ResultStore(spark, tmp_path), "stay_scores")
    stays = spark.range(100).toDF("icustay_id")
    for batch_id in range(10):
        updates_df = stays if batch_id < 2 else stays.where("icustay_id = 7")
        table.upsert(
            f"day{batch_id}",
            updates_df.withColumns(
                {"n_missing": F.lit(batch_id), "probability": F.lit(0.5)}
            ),
        )
    assert (
        len(list(tmp_path.glob("*/*day0/section=*"))) == 8
        and len(list(tmp_path.glob("*/*merged/section=*"))) == 1
    )
    assert rows(table.read()) == [
        (stay_id, 9 if stay_id == 7 else 1, 0.5) for stay_id in range(100)
    ]


def test_user_session_gets_defaults_only_for_unset_configs(spark, odd_dir):
    session, (overridden_key, unset_key) = spark.newSession(), QUERY_SETTINGS
    session.conf.set(overridden_key, "false")
    assert session.conf.get(unset_key) != QUERY_SETTINGS[unset_key]
    read_table(session, odd_dir, "patients")
    assert (session.conf.get(overridden_key), session.conf.get(unset_key)) == (
        "false",
        QUERY_SETTINGS[unset_key],
    )


def test_failed_write_leaves_no_partial_table(spark, tmp_path):
    results = ResultStore(spark, tmp_path)
    with pytest.raises(Exception, match="lost"):
        results.store(
            "table",
            spark.range(100).select(
                F.when(F.col("id") < 99, 1).otherwise(F.raise_error("lost"))
            ),
        )
    assert results.names() == []
    assert (
        results.store("table", spark.range(3)).count()
        == results.table("table", pytest.fail).count()
        == 3
    )


def test_rejects_output_dir_from_run_with_different_parameters(spark, tmp_path):
    ResultStore.open(spark, tmp_path, patients=[1])
    ResultStore.open(spark, tmp_path, patients=[1])
    with pytest.raises(ValueError, match="use a new folder"):
        ResultStore.open(spark, tmp_path, patients=[2])


@pytest.mark.parametrize("by_period", [False, True])
def test_upserts_apply_exactly_once_across_restarts_and_compaction(
    spark, tmp_path, by_period
):
    schema = StructType.fromDDL("key int, value int")

    def reopen_table():
        period = F.floor(F.col("key") / 10) if by_period else None
        return UpsertTable(
            ResultStore(spark, tmp_path),
            schema,
            keep_latest_by("key"),
            period,
            max_pending=2,
        )

    expected = {}
    for batch_id in range(6):
        updates = (
            {0: batch_id, batch_id: batch_id, 10 * batch_id: batch_id}
            if batch_id != 3
            else {}
        )
        with stopped_at(f"day{batch_id}"):
            reopen_table().upsert(
                f"day{batch_id}", create_local_dataframe(spark, updates.items(), schema)
            )
        assert rows(reopen_table().read()) == sorted(expected.items())
        assert reopen_table().upsert(
            f"day{batch_id}", create_local_dataframe(spark, updates.items(), schema)
        )
        expected |= updates
    table = reopen_table()
    files_before = snapshot_data_files(tmp_path)
    assert (
        not table.upsert("day0", create_local_dataframe(spark, [(0, 99)], schema))
        and snapshot_data_files(tmp_path) == files_before
    )
    table.compact()
    assert rows(table.read()) == sorted(expected.items())
    assert table.applied() == [f"day{batch_id}" for batch_id in range(6)]
    assert {path.name for path in tmp_path.glob("*merged/section=*")} == (
        {"section=0"} if by_period else set()
    )


def test_checkpoint_dir_holds_temp_files_and_is_required_on_cluster(spark):
    assert new_checkpoint_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)
