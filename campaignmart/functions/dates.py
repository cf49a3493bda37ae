"""Column expressions for campaign weeks and warehouse date formats.

Warehouse timestamps are timezone-naive local times. All results are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.functions.text import as_column, is_full_match

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Format and 1-based start position of the week-ending date (Sunday) in a weekly table name.
TOKEN_FORMAT = "ddMMyy"
TOKEN_START = 23

# Start time of the weekly run, as an offset from Monday 00:00.
RUN_START = timedelta(hours=6)

MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value.isoformat(sep=" ") if value else None).cast("timestamp_ntz")


def week_end(timestamp: Column | str) -> Column:
    """Return the Sunday ending the Monday-to-Sunday week that contains a timestamp or date."""
    return F.next_day(F.date_sub(F.to_date(timestamp), 1), "Sunday")


def week_number(timestamp: Column | str) -> Column:
    """Return the index of a timestamp's Monday-to-Sunday week, counted from the first week of 1970."""
    return F.floor(F.unix_date(week_end(timestamp)) / 7)


def first_run_date(timestamp: Column | str) -> Column:
    """Return the date (a Monday) of the first weekly run that starts at or after a timestamp."""
    return F.next_day(
        F.to_date(as_column(timestamp) - F.lit(RUN_START + MICROSECOND)), "Monday"
    )


def weeks_late(launched_at: Column | str, received_at: Column | str) -> Column:
    """Return the number of weekly runs a response missed. It is due in the first run after its launch week."""
    days_late = F.datediff(
        first_run_date(received_at), F.date_add(week_end(launched_at), 1)
    )
    return (days_late / 7).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds between two local timestamps, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def format_date_token(date_col: Column | str) -> Column:
    """Format a date as the token used in weekly table names."""
    return F.date_format(date_col, TOKEN_FORMAT)


def extract_date_token(table_name: Column | str) -> Column:
    """Extract the date token from a registered table name by position, without validating it."""
    return F.substring(table_name, TOKEN_START, len(TOKEN_FORMAT))


def parse_short_date(text: Column | str) -> Column:
    """Parse a date such as ``05-MAR-19``, assuming years 2000 to 2099. Return null for invalid input."""
    month = F.array_position(F.lit(list(MONTHS)), F.upper(F.substring(text, 4, 3)))
    year = F.concat(F.lit("20"), F.substring(text, 8, 2))
    parsed_date = F.concat_ws(
        "-", year, month.cast("string"), F.substring(text, 1, 2)
    ).try_cast("date")
    return F.when(is_full_match(text, "[0-9]{2}-[A-Za-z]{3}-[0-9]{2}"), parsed_date)
