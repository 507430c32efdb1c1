"""CLI for the corpus operators: `python -m ledgersift.llm <job> <corpus folder> <new folder>`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgersift.llm import queries
from ledgersift.session import build_session

JOBS = {
    "quality": queries.quality_verdicts,
    "boilerplate": queries.texts_without_boilerplate,
    "near-copies": queries.near_duplicate_classes,
    "repeats": queries.texts_without_repeats,
    "contamination": queries.benchmark_contamination,
    "personal-data": queries.personal_data_spans,
    "score": queries.language_model_scores,
    "embeddings": queries.embedding_duplicates,
    "chat": queries.rendered_conversations,
    "pack": queries.training_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="ledgersift.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("source", help="the folder with the corpus tables")
        subparser.add_argument("target", help="a new Parquet folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.source
    ).write.parquet(args.target)


if __name__ == "__main__":
    main()
