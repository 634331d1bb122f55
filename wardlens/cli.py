"""Command-line interface with subcommands for each study, individual jobs, data loading and streaming."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.hypertension.study import hypertension_study_run
from wardlens.plans.jobs import discover_jobs
from wardlens.plans.mortality.study import MortalityStudy
from wardlens.plans.review.run import patient_review_run
from wardlens.plans.topics.study import (
    COHERENCE_TERMS,
    KEYWORDS,
    TOPIC_COUNTS,
    keyword_related_words,
)
from wardlens.session import build_session
from wardlens.sources import extracts
from wardlens.sources.files import working_tables
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import HEART_RATE_ITEM_ID
from wardlens.sources.tables import read_stop_words, read_table
from wardlens.streaming import deliveries, notes, readings
from wardlens.streaming.batches import read_stream

log = logging.getLogger("wardlens")


@dataclass(frozen=True)
class FeedContext:
    """Inputs specified by the ``follow`` options. Each is loaded lazily by the feeds that need it."""

    spark: SparkSession
    options: argparse.Namespace

    def stream(self, table: str) -> DataFrame:
        return read_stream(
            self.spark,
            f"{self.options.landing}/{table}",
            table,
            self.options.files_per_batch,
        )

    def deliveries(self) -> list[str]:
        return deliveries.list_deliveries(self.spark, self.options.landing)

    def labels(self) -> DataFrame:
        return read_table(self.spark, self._required("input"), "hypertension_patients")

    def stop_words(self) -> Sequence[str]:
        return read_stop_words(self.spark, self._required("input"))

    def model(self) -> DataFrame:
        return self.spark.read.parquet(self._required("model"))

    def _required(self, option: str) -> str:
        if getattr(self.options, option) is None:
            raise ValueError(f"follow {self.options.name} needs --{option}")
        return getattr(self.options, option)


FEEDS: dict[str, Callable[[FeedContext, str], DataFrame]] = {
    "measurement-ranges": lambda ctx, out: readings.track_measurement_ranges(
        ctx.stream("chartevents"), out
    ),
    "hourly-vitals": lambda ctx, out: readings.track_hourly_vitals(
        ctx.stream("chartevents"), out
    ),
    "vital-features": lambda ctx, out: readings.track_vital_features(
        ctx.stream("hypertension_charts"), ctx.labels(), out
    ),
    "sequence-scores": lambda ctx, out: readings.track_sequence_scores(
        ctx.stream("hypertension_charts"), ctx.model, out
    ),
    "stay-summaries": lambda ctx, out: notes.track_stay_summaries(
        ctx.stream("icustays"), ctx.stream("noteevents"), out
    ),
    "vocabulary": lambda ctx, out: notes.track_vocabulary(
        ctx.stream("noteevents"), ctx.stop_words(), out
    ),
    "note-scores": lambda ctx, out: notes.score_arriving_notes(
        ctx.stream("noteevents"), ctx.model, out
    ),
    "topics": lambda ctx, out: notes.update_topic_model(
        ctx.stream("noteevents"), ctx.stop_words(), out
    ).top_terms(COHERENCE_TERMS),
    "chart-corrections": lambda ctx, out: deliveries.merge_chart_corrections(
        ctx.spark, ctx.deliveries(), out
    ),
    "scaler-statistics": lambda ctx, out: deliveries.merge_scaler_stats(
        ctx.labels(), ctx.deliveries(), out
    ),
    "stay-scores": lambda ctx, out: deliveries.upsert_risk_scores(
        ctx.spark, ctx.model, ctx.deliveries(), out
    ),
}
LOADERS = {
    "notes": extracts.load_note_extract,
    "charts": extracts.load_chart_extracts,
    "readings": extracts.load_bedside_readings,
    "inferred": extracts.load_undeclared,
    "all": extracts.convert_tables,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its result and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with working_tables(spark := build_session()):
            result = options.run(spark, options)
            result.orderBy(result.columns[:2]).show(options.show)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_mortality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    study = MortalityStudy(spark, options.input, options.output)
    return study.fit()[0].to_table(spark) if options.fit_only else study.run()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.name]
    result_store = ResultStore.open(
        spark, options.output, job=options.name, input=options.input
    )
    job_kwargs = (
        {"output_dir": f"{result_store.path}/steps"}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    return result_store.table("result", lambda: job(spark, options.input, **job_kwargs))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Studies of intensive-care records, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable, needs_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input",
            required=needs_input,
            help="folder of input tables, as Parquet or gzip CSV",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the results; name it again to resume",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    review = add_command(
        "review",
        "store the four patient reports",
        lambda spark, opts: patient_review_run(
            spark, opts.input, opts.output, opts.patients, opts.item
        ),
    )
    review.add_argument(
        "--patients", type=int, nargs="+", help="subject ids; by default everyone"
    )
    review.add_argument(
        "--item",
        type=int,
        default=HEART_RATE_ITEM_ID,
        help="item code of the range report",
    )

    mortality = add_command(
        "mortality",
        "fit and evaluate the stay, note and combined models of death",
        _run_mortality,
    )
    mortality.add_argument(
        "--fit-only",
        action="store_true",
        help="store the two models and evaluate nothing",
    )

    add_command(
        "hypertension",
        "fit and evaluate five regressions and four recurrent networks",
        lambda spark, opts: hypertension_study_run(spark, opts.input, opts.output),
    )

    topics = add_command(
        "topics",
        "choose the most coherent topic model and list the words related to keywords",
        lambda spark, opts: keyword_related_words(
            spark, opts.input, opts.output, opts.keywords, opts.topic_counts
        ),
    )
    topics.add_argument("--keywords", nargs="+", default=KEYWORDS)
    topics.add_argument("--topic-counts", type=int, nargs="+", default=TOPIC_COUNTS)

    load = add_command(
        "load",
        "load CSV extracts into tables",
        lambda spark, opts: LOADERS[opts.name](spark, opts.input, opts.output),
    )
    load.add_argument("name", choices=LOADERS)

    follow = add_command(
        "follow",
        "bring a result up to date with the records that have arrived",
        lambda spark, opts: FEEDS[opts.name](FeedContext(spark, opts), opts.output),
        needs_input=False,
    )
    follow.add_argument("name", choices=FEEDS)
    follow.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder per streamed table, or per delivery",
    )
    follow.add_argument("--model", help="stored model table, for the feeds that score")
    follow.add_argument(
        "--files-per-batch", type=int, help="most files in one batch of a stream"
    )

    add_command(
        "job", "run any single job and store its result", _run_job
    ).add_argument("name", choices=sorted(discover_jobs()), metavar="name")
    subparsers.add_parser("jobs", help="list the single jobs")
    return parser
