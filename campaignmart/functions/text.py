"""String column expressions. The warehouse treats an empty string as a missing value."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an unsigned decimal number that fits NUMBER_TYPE, with optional leading and trailing spaces.
NUMBER_PATTERN = r" *[0-9]{1,12}(\.[0-9]{1,6})? *"
NUMBER_TYPE = "decimal(18,6)"


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a ``Column``, as built-in Spark functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_missing(text: Column | str) -> Column:
    """Return true if the string is null or empty. The result is never null."""
    return F.coalesce(as_column(text), F.lit("")) == ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def default_if_missing(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.coalesce(empty_to_null(text), F.lit(default))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return true if the entire string matches the regex. Unlike with ``$``, a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so that characters such as the dotless i are not mapped to ASCII."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def strip_tokens(text: Column | str, tokens: Iterable[str]) -> Column:
    """Remove all occurrences of each token, in the order given."""
    stripped = as_column(text)
    for token in tokens:
        stripped = F.replace(stripped, F.lit(token))
    return stripped


def strip_to_number(
    text: Column | str, tokens: Iterable[str], strict: bool = False
) -> Column:
    """Remove the tokens and parse the remaining string as an exact decimal.

    Invalid values yield null, or raise an error if ``strict``. A null or empty remainder yields null in both modes.
    """
    stripped = strip_tokens(text, tokens)
    number = F.when(
        is_full_match(stripped, NUMBER_PATTERN), F.trim(stripped).try_cast(NUMBER_TYPE)
    )
    if strict:
        return number.when(
            stripped != "",
            F.raise_error(F.concat(F.lit("Not a number: "), as_column(text))),
        )
    return number


def concat_fields(fields: Iterable[Column | str], separator: str = ",") -> Column:
    """Concatenate values of any type as strings. Nulls become empty fields, whereas ``concat_ws`` skips them."""
    string_cols = (
        F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields
    )
    return F.concat_ws(separator, *string_cols)
