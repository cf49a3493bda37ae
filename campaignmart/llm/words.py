"""Word tokenization. Words are delimited by ASCII whitespace, matching ``bytes.split``."""

import re
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

_NORMALISED = re.sub(f"[{SEPARATORS}]".encode(), b" ", bytes(range(256)).lower())


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null.

    Splitting on a single character avoids a regex match per word.
    """
    space_delimited = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(space_delimited, " "), "")


def word_count(text: Column) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.size(split_words(text)).cast("long")


def normalised_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split the text on :data:`SEPARATORS`."""
    return text.translate(_NORMALISED).split()


def sliding_windows(words: Sequence[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    """Iterate over the n-grams of ``length`` words, in order."""
    return zip(*(islice(words, offset, None) for offset in range(length)), strict=False)
