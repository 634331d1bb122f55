"""``python -m wardlens.llm JOB --input CORPUS --output FOLDER``: run one corpus job and store its result."""

from __future__ import annotations

import argparse
import inspect
import uuid
from collections.abc import Sequence

from wardlens.llm import queries
from wardlens.session import build_session
from wardlens.sources.files import working_tables
from wardlens.sources.results import ResultStore

JOBS = {
    "shards": queries.document_shards,
    "quality": queries.document_quality,
    "token-store": queries.stored_token_ids,
    "simhash": queries.simhash_groups,
    "lines": queries.repeated_lines,
    "embeddings": queries.embedding_groups,
    "toxicity": queries.toxicity_scores,
    "decontamination": queries.benchmark_overlap,
    "token-counts": queries.token_counts,
    "pieces": queries.sentence_pieces,
    "likeliest-pieces": queries.likeliest_pieces,
    "filter-audit": queries.filter_interactions,
    "byte-pairs": queries.byte_pair_digests,
    "spelling": queries.spelling_variants,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write a job's ``result`` table to the output directory unless it already exists, and print its first rows."""
    parser = argparse.ArgumentParser(
        prog="wardlens.llm", description="Prepare a text corpus for training, on Spark."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input", required=True, help="corpus folder with Parquet tables"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument(
        "--tokenizers", help="folder of vocabulary files; by default TOKENIZER_DIR"
    )
    parser.add_argument(
        "--state",
        help="for filter-audit: a folder in which a later run takes up only new files",
    )
    options = parser.parse_args(argv)

    spark, job = build_session(), JOBS[options.job]
    result_store = ResultStore.open(
        spark, options.output, job=options.job, input=options.input
    )
    # Use a unique directory to avoid writing into an incomplete store left by an interrupted run.
    store_dir = f"{result_store.path}/store-{uuid.uuid4().hex[:8]}"
    optional_kwargs = {
        "tokenizer_dir": options.tokenizers,
        "output_dir": store_dir,
        "state_dir": options.state,
    }
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    with working_tables(spark):
        result_store.table(
            "result", lambda: job(spark, options.input, **job_kwargs)
        ).show()


if __name__ == "__main__":
    main()
