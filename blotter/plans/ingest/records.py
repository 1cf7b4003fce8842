"""Parse raw CSV lines into the schema's columns, as strings."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    lower,
    posexplode,
    regexp_replace,
    trim,
)
from pyspark.sql.types import StructType

from blotter.functions.csv_fields import csv_field, csv_fields, field_at
from blotter.operators.columns import with_columns_once
from blotter.operators.joins import lookup_join
from blotter.operators.split_records import (
    LINE_KEY,
    RECORD_KEY,
    reassemble_records,
    find_split_record_lines,
)
from blotter.scratch import checkpoint, stage
from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder
from blotter.sources.delivery import Delivery

log = logging.getLogger(__name__)


def with_fields(lines: DataFrame, schema: StructType, *field_names: str) -> DataFrame:
    """Add columns for `field_names` (all by default), parsed from line_text by their position in `schema`.

    Values are unquoted but otherwise unchanged. Empty and missing fields become null and extra fields are
    ignored, so a malformed line never fails a job.
    """
    positions = {name: schema.names.index(name) for name in field_names or schema.names}
    # Extracting fields individually is faster as long as it scans fewer fields in total than a full line has.
    if sum(positions.values()) < len(schema):
        return with_columns_once(
            lines,
            {name: csv_field("line_text", index) for name, index in positions.items()},
        )
    fields = {name: field_at("_fields", index) for name, index in positions.items()}
    return (
        with_columns_once(lines, {"_fields": csv_fields("line_text")})
        .withColumns(fields)
        .drop("_fields")
    )


def parse_crime_lines(lines: DataFrame, *field_names: str) -> DataFrame:
    """Parse `field_names` (all by default) from crime file lines and drop line_text."""
    return with_fields(lines, schemas.CRIMES, *field_names).drop("line_text")


def find_header_mismatches(delivery: Delivery) -> DataFrame:
    """Return the header fields that do not match the crime schema after normalizing case and whitespace."""
    header_pairs = arrays_zip(
        csv_fields("line_text").alias("heading"),
        lit(schemas.CRIMES.names).alias("expected"),
    )
    return (
        delivery.headers.frame.select(
            "file_name", posexplode(header_pairs).alias("column_index", "pair")
        )
        .select("file_name", "column_index", "pair.*")
        .filter(
            ~regexp_replace(lower(trim("heading")), r"\s+", "_").eqNullSafe(
                col("expected")
            )
        )
    )


def stack_crime_files(delivery: Delivery) -> DataFrame:
    """Union all crime files under the schema's column names, logging a warning for each header mismatch."""
    for mismatch in find_header_mismatches(delivery).toLocalIterator():
        log.warning("%s: column %d is headed %r but is read as %s", *mismatch)
    return parse_crime_lines(delivery.records().select("file_name", "line_text"))


def parse_multiline_records(
    lines: DataFrame, field_names: Sequence[str] = ("dr_no", "address", "lat", "lon")
) -> DataFrame:
    """Return the requested fields and line count of each crime record, allowing line breaks in quoted fields."""
    split_lines = stage(find_split_record_lines(lines))
    single_line_records = lookup_join(
        Delivery.of_lines(lines).records(), split_lines, LINE_KEY, "anti"
    )
    single_line_records = single_line_records.selectExpr(
        "line_id AS first_line_id", "file_name", "1 AS n_lines", "line_text"
    )

    positions = {name: schemas.CRIMES.names.index(name) for name in field_names}
    reassembled = checkpoint(
        reassemble_records(
            checkpoint(lookup_join(lines, split_lines, LINE_KEY)), positions
        )
    )
    # A header may also span multiple lines. Its duplicates then do too, and are matched by digest.
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_line_id")
    )
    headers = lookup_join(reassembled, first_lines, RECORD_KEY, "semi").select(
        "file_name", "n_lines", "digest"
    )
    reassembled = lookup_join(reassembled, headers, headers.columns, "anti").drop(
        "digest"
    )
    return parse_crime_lines(single_line_records, *field_names).unionByName(reassembled)


def union_crime_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 28 fields of every record in the raw crime delivery, as strings."""
    return stack_crime_files(DataFolder(spark, data_dir).delivery("crime_lines"))


def read_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crime delivery, reassembling multiline records."""
    return parse_multiline_records(DataFolder(spark, data_dir).read("crime_lines"))
