"""Load a delivery of raw CSV files, each with its own header, as one DataFrame of text lines."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    lit,
    monotonically_increasing_id,
)

from blotter.functions.text import is_blank
from blotter.operators.bounded import create_local_df, collect_if_small
from blotter.operators.concurrency import run_in_parallel
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import first_per_group
from blotter.operators.sequences import with_preceding_aggregates
from blotter.scratch import StagedDataFrame, checkpoint, stage
from blotter.sources.filesystem import escape_glob
from blotter.sources.readers import base_name

_FEW_FILES = 1000


@dataclass(frozen=True)
class Delivery:
    """Raw CSV files: `lines` has file_name, line_text and optionally line_id; `headers` has each file's first line."""

    lines: DataFrame
    headers: StagedDataFrame

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Delivery":
        """Build a delivery from a table of lines, taking the line with the lowest line_id as each file's header."""
        header_ids = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
        header_id_rows = collect_if_small(header_ids, _FEW_FILES)
        if header_id_rows:
            # A filter on literal IDs is pushed down to the Parquet reader, which skips nearly all of the text.
            candidates = lines.filter(
                col("line_id").isin([row.line_id for row in header_id_rows])
            )
            header_id = create_map(
                *(lit(value) for row in header_id_rows for value in row)
            )[col("file_name")]
            headers = candidates.filter(col("line_id") == header_id)
        else:
            headers = lookup_join(lines, header_ids, ["file_name", "line_id"], "semi")
        return cls(lines, stage(headers.select("file_name", "line_text")))

    @classmethod
    def of_files(
        cls, spark: SparkSession, paths: Sequence[str], numbered: bool = False
    ) -> "Delivery":
        """Read a delivery from text files. `numbered` adds line IDs, which requires checkpointing all of the text."""
        text_df = spark.read.text(list(paths))
        files = [unquote(uri) for uri in text_df.inputFiles()]
        if len(set(map(base_name, files))) < len(files):
            raise ValueError("The files of a delivery need different names.")
        lines = text_df.select(
            expr("url_decode(replace(_metadata.file_name, '+', '%2B'))").alias(
                "file_name"
            ),
            col("value").alias("line_text"),
            col("_metadata.file_block_start").alias("split"),
        )
        headers = (
            _read_headers_per_file(spark, files)
            if len(files) <= _FEW_FILES
            else _scan_headers(lines)
        )
        return cls(
            (_with_line_ids(lines) if numbered else lines).drop("split"), stage(headers)
        )

    def records(self) -> DataFrame:
        """Return the data lines, excluding blank lines and lines that match their own file's header."""
        non_blank_lines = self.lines.filter(~is_blank("line_text"))
        return lookup_join(
            non_blank_lines, self.headers, ["file_name", "line_text"], "anti"
        )

    def with_header_flag(self) -> DataFrame:
        """Return all lines, with `is_header` set for each file's header and any duplicates of it."""
        flagged_headers = replace(
            self.headers, frame=self.headers.frame.withColumn("is_header", lit(True))
        )
        return lookup_join(
            self.lines, flagged_headers, ["file_name", "line_text"], "left"
        ).fillna({"is_header": False})


def _read_headers_per_file(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read only the first line of each file, using one small Spark job per file."""
    first_rows = run_in_parallel(
        spark, lambda file: spark.read.text(escape_glob(file)).first(), files
    )
    headers = [
        (base_name(file), row.value) for file, row in zip(files, first_rows) if row
    ]
    return create_local_df(spark, headers, "file_name string, line_text string")


def _scan_headers(lines: DataFrame) -> DataFrame:
    """Extract all headers in a single scan, regardless of the number of files."""
    first_split_lines = lines.filter("split = 0").withColumn(
        "position", monotonically_increasing_id()
    )
    return first_per_group(first_split_lines, ["file_name"], ["position"]).select(
        "file_name", "line_text"
    )


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Assign sequential IDs from 1 across files. Each split is read in order, so the lines need no shuffle."""
    lines = checkpoint(lines.withColumn("position", monotonically_increasing_id()))
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("n"), F.max("position").alias("last")
    )
    splits = with_preceding_aggregates(
        splits, [], ["file_name", "split"], sums={"before": col("n")}
    )
    offsets = splits.selectExpr("file_name", "split", "before + n - last AS shift")
    return lookup_join(lines, offsets, ["file_name", "split"]).select(
        (col("position") + col("shift")).alias("line_id"), "file_name", "line_text"
    )
