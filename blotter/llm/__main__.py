"""Run one text operator on the tables of a data folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blotter.llm import jobs

JOBS = (
    jobs.document_languages,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.personal_data,
    jobs.toxicity_scores,
    jobs.license_notices,
    jobs.piece_encoding,
    jobs.chat_perspectives,
    jobs.nearest_embeddings,
    jobs.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the session configured by `spark-submit`, falling back to a local session."""
    parser = ArgumentParser(prog="python -m blotter.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", metavar="DATA_DIR")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("blotter")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result_df = args.job(spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
