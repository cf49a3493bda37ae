"""Document-level text statistics used for quality scoring. All are independent of language and topic."""

import math
import string
import zlib
from collections import Counter

import numpy as np

from campaignmart.llm.words import sliding_windows

# Byte classes, each measured as a fraction of the text's bytes.
BYTE_KINDS = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t\v\f\r",
    "line_break_share": b"\n",
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#*$%&|<>",
    "code_share": b"/\\=_@{}[]()+~^`",
    "non_ascii_share": bytes(range(128, 256)),
}

WORD_STATISTICS = (
    "log_words",
    "inverse_root_words",
    "log_word_length",
    "log_line_length",
    "distinct_word_share",
    "commonest_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "compressed_share",
)

STATISTICS = (*BYTE_KINDS, *WORD_STATISTICS)

_KIND_OF_BYTE = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_KINDS.values()], float
)


def text_statistics(text: bytes) -> np.ndarray:
    """Compute the values of :data:`STATISTICS`. All are finite, even for an empty text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    frequencies = Counter(words)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_fractions = (
        _KIND_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    word_statistics = [
        math.log1p(len(words)),
        1 / math.sqrt(len(words) + 1),
        math.log1p(len(text) / n_words),
        math.log1p(len(words) / n_lines),
        len(frequencies) / n_words,
        max(frequencies.values(), default=0) / n_words,
        (max(len(words) - 2, 0) - len(set(sliding_windows(words, 3)))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        min(len(zlib.compress(text, 1)) / n_bytes, 1),
    ]
    return np.concatenate([byte_fractions, word_statistics], dtype=np.float32)
