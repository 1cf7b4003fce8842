"""Reassemble CSV records that span multiple lines because of line breaks in quoted fields.

A record continues onto the next line of its file until its quote count is even. Spark's multiline reader
handles this by reading a whole file in one task. Here lines are parsed independently and assigned to records
and fields using running counts. One unmatched quote turns the rest of the file into a single record, so the
full record text is never collected: only the fragments of the requested fields are.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from blotter.functions.csv_fields import (
    csv_fields,
    ends_in_quoted_field,
    has_open_quote,
)
from blotter.functions.text import null_if_empty
from blotter.operators.sequences import with_preceding_aggregates

LINE_KEY = ["file_name", "line_id"]
RECORD_KEY = ["file_name", "first_line_id"]


def find_split_record_lines(lines: DataFrame) -> DataFrame:
    """Return file_name, line_id and the record's first_line_id for each line that is not a complete record.

    A record is open after an odd number of lines with unbalanced quotes, and starts at the last of those lines.
    """
    unbalanced_line_id = when(col("odd"), col("line_id"))
    quote_flags = lines.select(*LINE_KEY, has_open_quote("line_text").alias("odd"))
    quote_flags = with_preceding_aggregates(
        quote_flags,
        ["file_name"],
        ["line_id"],
        {"n_odd": col("odd").cast("int")},
        {"last_odd": unbalanced_line_id},
    )
    first_line_id = when(col("n_odd") % 2 == 1, col("last_odd")).otherwise(
        unbalanced_line_id
    )
    return quote_flags.select(*LINE_KEY, first_line_id.alias("first_line_id")).filter(
        "first_line_id IS NOT NULL"
    )


def reassemble_records(lines: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Return one row per record with the fields at `positions`, n_lines and a `digest` of the record text.

    `lines` is the output of `find_split_record_lines` joined with line_text.
    """
    counts = {"number": lit(1), "separators": size("pieces") - 1}
    numbered = with_preceding_aggregates(
        _with_field_fragments(lines), RECORD_KEY, ["line_id"], counts
    )

    def reassemble_field(position: int) -> Column:
        fragment = get(
            "pieces", greatest(position - col("separators"), lit(-1)).cast("int")
        )
        fragments = collect_list(
            when(fragment.isNotNull(), struct("number", fragment.alias("piece")))
        )
        return null_if_empty(array_join(sort_array(fragments)["piece"], ""))

    return numbered.groupBy(*RECORD_KEY).agg(
        count("*").cast("int").alias("n_lines"),
        *(
            reassemble_field(position).alias(name)
            for name, position in positions.items()
        ),
        bit_xor(xxhash64("number", "line_hash")).alias("digest"),
    )


def _with_field_fragments(lines: DataFrame) -> DataFrame:
    """Split each line on its delimiters. A continuation line's first fragment belongs to the previous field."""
    is_first_line = col("line_id") == col("first_line_id")
    text = col("line_text")
    text_if_unquoted = when(is_first_line, text).otherwise(concat(lit("\n"), text))
    text_if_quoted = when(is_first_line, text).otherwise(concat(lit('"\n'), text))
    # An interior line of a record has an even quote count. It either preserves the quote state or ends in the
    # same state regardless of how it started. The last preceding line of the latter kind gives the start state.
    ends_quoted = ends_in_quoted_field(text_if_unquoted)
    known_quote_state = when(
        ends_quoted == ends_in_quoted_field(text_if_quoted),
        struct("line_id", ends_quoted.alias("quoted")),
    )
    lines = with_preceding_aggregates(
        lines.withColumn("settles", known_quote_state),
        RECORD_KEY,
        ["line_id"],
        maxima={"begins": col("settles")},
    )
    lines = lines.withColumn(
        "continued",
        when(col("begins.quoted"), text_if_quoted).otherwise(text_if_unquoted),
    )
    fragments = csv_fields("continued").alias("pieces")
    return lines.select(
        *RECORD_KEY, "line_id", xxhash64(text).alias("line_hash"), fragments
    )
