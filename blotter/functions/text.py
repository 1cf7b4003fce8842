"""Column expressions for parsing numbers, labels and code lists from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    split,
    trim,
    upper,
    when,
)

_PLAIN_DECIMAL = r"[+-]?[0-9]++(\.[0-9]++)?"
_NORMALISED_LABEL_PATTERN = r"[0-9A-Z]++(?: [0-9A-Z]++)*+"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast strings that match the pattern and return null otherwise; Spark's own casts are far more permissive."""
    return when(matches(text, pattern), as_column(text).try_cast(data_type))


def code_number(text: Column | str) -> Column:
    """Parse a numeric code of up to nine digits, so that '07', '7' and ' 7' yield the same key."""
    return cast_if_matches(text, r" *[0-9]{1,9} *", "int")


def signed_integer(text: Column | str) -> Column:
    """Parse an optionally signed integer, ignoring leading and trailing spaces."""
    return cast_if_matches(text, r" *[+-]?[0-9]+ *", "int")


def plain_decimal(text: Column | str) -> Column:
    """Parse a plain decimal such as '-118.25', rejecting spaces, exponents, 'NaN' and 'Infinity'."""
    return cast_if_matches(text, _PLAIN_DECIMAL, "double")


def is_plain_decimal(text: Column | str) -> Column:
    """Check whether the string consists of digits with an optional sign and an optional fractional part."""
    return matches(text, _PLAIN_DECIMAL)


def parse_decimal(text: Column | str) -> Column:
    """Parse decimal or scientific notation, such as ' .5' or '3.4e1', rejecting 'NaN' and 'Infinity'."""
    return cast_if_matches(
        text, r" *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)? *", "double"
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return trim(text) == ""


def normalise_label(text: Column | str) -> Column:
    """Trim and uppercase a label, returning null if it is blank."""
    return upper(null_if_empty(trim(text)))


def tidy_address(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space, then apply `normalise_label`."""
    normalised = normalise_label(regexp_replace(text, r"\s+", " "))
    return when(matches(text, _NORMALISED_LABEL_PATTERN), as_column(text)).otherwise(
        normalised
    )


def code_set(text: Column | str) -> Column:
    """Split a space-separated list into an array of distinct codes, sorted by code point."""
    return sort_array(array_distinct(array_remove(split(text, " "), "")))
