"""Convert crime files and report on them, or run any job in the catalogue on a data folder."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from blotter.catalogue import JOBS, JOBS_BY_TOPIC
from blotter.functions.crime_fields import ZeroRule
from blotter.functions.temporal import TimeEncoding
from blotter.operators.geodesic import Unit
from blotter.plans.ingest import conversion, validation
from blotter.plans.reports import all_reports, divisions, months, shape, street
from blotter.scratch import new_scratch_path
from blotter.sources import schemas
from blotter.sources.data_folder import TABLE_SCHEMAS
from blotter.sources.delivery import Delivery
from blotter.sources.readers import (
    FileFormat,
    read_crime_files,
    read_crimes,
    read_source,
    union_required_columns,
)

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the session configured by `spark-submit`, falling back to a local session."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("blotter")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result_df = args.command(spark, args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert each CSV file to its own Parquet dataset."""
    return conversion.convert(
        Delivery.of_files(spark, args.files), args.output, args.if_exists
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load files with the schema of a data folder table, ready to be saved as that table."""
    schema = TABLE_SCHEMAS[args.table]
    if schema == schemas.LINES:
        return Delivery.of_files(spark, args.files, numbered=True).lines
    sources = {
        path: read_source(spark, path, schema, args.format, args.multi_line)
        for path in args.files
    }
    return union_required_columns(sources, schema.names)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate CSV crime files, quarantine invalid lines and count lines by verdict."""
    delivery = Delivery.of_files(spark, args.files, numbered=True)
    validation_df = validation.validate_lines(
        delivery, args.output or new_scratch_path(spark, "validation")
    )
    return validation_df.groupBy("verdict").count().orderBy("verdict")


def _shape(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report row and column counts for each crime file and for their filtered union."""
    return shape.build_shape_report(_read_crime_files(spark, args), args.zero_rule)


def _months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the top months of each year by crime count."""
    build_report = (
        months.busiest_months_with_ties if args.ties else months.busiest_months
    )
    return build_report(
        union_required_columns(_read_crime_files(spark, args), ["date_occ"]), args.top
    )


def _street(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count street crimes by part of the day."""
    crimes = union_required_columns(
        _read_crime_files(spark, args), ["time_occ", "premis_desc"]
    )
    return street.build_street_report(crimes, args.time_encoding, args.unknown_time)


def _street_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the street report from raw CSV lines, selecting fields by position rather than by header name."""
    return street.build_street_report_from_lines(
        Delivery.of_files(spark, args.files).records()
    )


def _divisions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report firearm crime counts and mean distance from the station, by division."""
    crime_files = _read_crime_files(spark, args)
    stations = _read_stations(spark, args)
    return divisions.build_division_report(
        crime_files, stations, args.unit, args.zero_rule, args.check_unique
    )


def _divisions_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the division report from raw CSV lines, keeping crimes whose area has no matching station."""
    crimes = Delivery.of_files(spark, args.files)
    stations = Delivery.of_files(spark, [args.stations], numbered=True)
    return divisions.build_division_report_from_lines(
        crimes.records(), stations.records(), args.unit
    )


def _reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the months, street and division reports, resuming any interrupted run."""
    return all_reports.write_all_reports(
        _read_crime_files(spark, args),
        _read_stations(spark, args),
        args.output,
        args.redo,
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the crime_data view, which has the columns common to all crime files."""
    crimes = read_crimes(
        spark, *args.files, file_format=args.format, multi_line=args.multi_line
    )
    crimes.createOrReplaceTempView(months.CRIME_VIEW)
    return spark.sql(args.query)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on a data folder."""
    job = JOBS[args.job]
    if args.output is None:
        return job(spark, args.data_dir)
    if "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} keeps no tables of its own. Use --save to store its result."
        )
    return job(spark, args.data_dir, output=args.output)


def _list_jobs() -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:<40}{inspect.getdoc(job).splitlines()[0]}")


def _read_crime_files(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    return read_crime_files(
        spark, *args.files, file_format=args.format, multi_line=args.multi_line
    )


def _read_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_source(
        spark, args.stations, schemas.STATIONS, args.format, args.multi_line
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the jobs that 'run' can start."
    ).set_defaults(command=None)

    def add_command(
        name: str, command: Command, *option_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in (*option_adders, _result_options):
            add_options(subparser)
        return subparser

    convert_parser = add_command("convert", _convert, _csv_files_argument)
    convert_parser.add_argument(
        "--output", required=True, help="folder that gets one dataset per file"
    )
    convert_parser.add_argument(
        "--if-exists",
        choices=get_args(conversion.IfExists),
        default="error",
        help="'skip' resumes a stopped run",
    )

    add_command("load", _load, _file_options).add_argument(
        "--table", required=True, choices=TABLE_SCHEMAS
    )
    add_command("validate", _validate, _csv_files_argument).add_argument(
        "--output", help="folder that gets the quarantine"
    )
    add_command("shape", _shape, _file_options, _zero_rule_option)

    months_parser = add_command("months", _months, _file_options)
    months_parser.add_argument("--top", type=int, default=3)
    months_parser.add_argument(
        "--ties", action="store_true", help="tied months share a rank and all stay"
    )

    street_parser = add_command("street", _street, _file_options)
    street_parser.add_argument(
        "--time-encoding", choices=get_args(TimeEncoding), default="hhmm"
    )
    street_parser.add_argument(
        "--unknown-time", metavar="LABEL", help="where unreadable times count"
    )
    add_command("street-lines", _street_lines, _csv_files_argument)

    divisions_parser = add_command(
        "divisions", _divisions, _file_options, _station_option, _zero_rule_option
    )
    divisions_parser.add_argument("--unit", choices=get_args(Unit), default="km")
    divisions_parser.add_argument(
        "--check-unique",
        action="store_true",
        help="fail if a precinct has several stations",
    )
    divisions_lines_parser = add_command(
        "divisions-lines", _divisions_lines, _csv_files_argument, _station_option
    )
    divisions_lines_parser.add_argument("--unit", choices=get_args(Unit), default="mi")

    reports_parser = add_command("reports", _reports, _file_options, _station_option)
    reports_parser.add_argument(
        "--output", required=True, help="folder that gets one table per report"
    )
    reports_parser.add_argument(
        "--redo", action="store_true", help="also replace the reports that are finished"
    )

    add_command("sql", _sql, _file_options).add_argument("--query", required=True)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument(
        "--output",
        help="folder for the job's own tables; the same folder resumes a streaming job",
    )
    return parser


def _csv_files_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "files",
        nargs="+",
        metavar="CSV",
        help="CSV file with a header, or a folder of such",
    )


def _file_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "files",
        nargs="+",
        metavar="FILE",
        help="CSV file, Parquet file or converted dataset",
    )
    parser.add_argument(
        "--format",
        choices=get_args(FileFormat),
        help="of all inputs, if their names do not tell",
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )


def _station_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stations", required=True, metavar="FILE", help="the list of police stations"
    )


def _zero_rule_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--zero-rule",
        choices=get_args(ZeroRule),
        default="both",
        help="which zero coordinates mark an unknown place",
    )


def _result_options(parser: ArgumentParser) -> None:
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="N",
        help="print the first N rows of the result",
    )
    output_group.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
