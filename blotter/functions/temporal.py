"""Column expressions for parsing `MM/dd/yyyy ...` dates and HHMM times."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, make_dt_interval, substring, when

from blotter.functions.text import as_column, cast_if_matches, signed_integer

TimeEncoding = Literal["hhmm", "minutes"]

# Parts of the day as (start hour inclusive, end hour exclusive). The remaining hours are night.
DAY_PART_HOURS = {"Morning": (5, 12), "Afternoon": (12, 17), "Evening": (17, 21)}
NIGHT = "Night"


def extract_date_text(date: Column | str) -> Column:
    """Extract the date prefix of the string, dropping any trailing time."""
    return substring(date, 1, len("MM/dd/yyyy"))


def written_year(date: Column | str) -> Column:
    """Extract the year by position, without validating the date."""
    return signed_integer(substring(date, 7, 4))


def written_month(date: Column | str) -> Column:
    """Extract the month by position, without validating the date."""
    return signed_integer(substring(date, 1, 2))


def calendar_day(date: Column | str) -> Column:
    """Parse the leading `MM/dd/yyyy` date; invalid values such as '02/30/2015', '1/5/2015' or 'UNKNOWN' yield null."""
    date = as_column(date)
    iso_date = concat_ws(
        "-", substring(date, 7, 4), substring(date, 1, 2), substring(date, 4, 2)
    )
    return when(
        date.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"), iso_date.try_cast("date")
    )


def clock_time(time: Column | str) -> Column:
    """Parse an HHMM time as an integer: '830' is 08:30 and '5' is 00:05; '2400' and '1275' yield null."""
    return cast_if_matches(time, r" *(([01]?[0-9]|2[0-3])?[0-5])?[0-9] *", "int")


def extract_hour(hhmm: Column | str) -> Column:
    """Extract the hour from an HHMM integer."""
    return (as_column(hhmm) / 100).cast("int")


def local_timestamp(date: Column | str, hhmm: Column | str) -> Column:
    """Combine a date and an HHMM integer into a timestamp without time zone."""
    since_midnight = make_dt_interval(lit(0), extract_hour(hhmm), as_column(hhmm) % 100)
    return as_column(date).cast("timestamp_ntz") + since_midnight


def part_of_day(
    time: Column | str,
    encoding: TimeEncoding = "hhmm",
    unknown: str | None = None,
    hour_ranges: Mapping[str, tuple[int, int]] = DAY_PART_HOURS,
) -> Column:
    """Label a time with its part of the day, or with `unknown` if it cannot be parsed.

    `encoding` specifies whether the value is an HHMM time (830 is 08:30) or minutes since
    midnight (830 is 13:50).
    """
    parse_time, units_per_hour = {
        "hhmm": (clock_time, 100),
        "minutes": (signed_integer, 60),
    }[encoding]
    parsed_time = parse_time(time)
    label = when(parsed_time.isNull(), lit(unknown))
    for name, (start_hour, end_hour) in hour_ranges.items():
        label = label.when(
            parsed_time.between(
                start_hour * units_per_hour, end_hour * units_per_hour - 1
            ),
            name,
        )
    return label.otherwise(NIGHT)
