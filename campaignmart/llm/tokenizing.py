"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges a visible character with the whitespace after it, or a letter with punctuation.
Texts can be split at these boundaries without changing their ids. Most of the resulting segments are common words, so
each distinct segment is tokenized once and cached.
"""

import json
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from campaignmart.llm.batches import bounded_slices

# Limits for the per-worker token id cache: number of segments, and bytes per segment.
REMEMBERED_PIECES = 600_000
REMEMBERED_PIECE_BYTES = 48

# The tokenizer needs over 100 bytes of memory per input byte in a call.
BYTES_PER_CALL = 4096

_PUNCTUATION = ",."

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_SPACE_PREFIXES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each. Null texts have no tokens."""
        data, text_offsets = _get_data_and_offsets(
            texts.fill_null("").cast(pa.large_binary())
        )
        is_boundary = (
            _find_safe_boundaries(data)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = _to_binary_array(data, segment_offsets).dictionary_encode()
        distinct_segment_ids = pa.array(
            self._ids(_as_list(segments.dictionary)), pa.large_binary()
        )
        ids, id_offsets = _get_data_and_offsets(
            distinct_segment_ids.take(segments.indices)
        )
        return (
            ids.view("<u4"),
            np.diff(id_offsets[np.searchsorted(segment_offsets, text_offsets)]) // 4,
        )

    def _ids(self, segments: list[bytes]) -> list[bytes]:
        """Return each segment's token ids as little-endian 32-bit integers, tokenizing only cache misses."""
        results = list(map(self._known.get, segments))
        miss_indices = [index for index, ids in enumerate(results) if ids is None]
        misses = [segments[index] for index in miss_indices]
        for chunk in bounded_slices(np.fromiter(map(len, misses), int), BYTES_PER_CALL):
            for index, segment, ids in zip(
                miss_indices[chunk],
                misses[chunk],
                self._ask_library(misses[chunk]),
                strict=True,
            ):
                results[index] = ids
                if len(segment) <= REMEMBERED_PIECE_BYTES:
                    self._known[segment] = ids
        # Frequent segments tend to be cached early, so evict the newest entries first.
        for segment in list(
            islice(reversed(self._known), max(len(self._known) - REMEMBERED_PIECES, 0))
        ):
            del self._known[segment]
        return results

    def _ask_library(self, segments: list[bytes]) -> list[bytes]:
        texts = [segment.decode(errors="replace") for segment in segments]
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = 4 * np.searchsorted(encoded.word_ids, np.arange(len(segments) + 1))
        return _as_list(_to_binary_array(np.array(encoded.ids, "<u4"), offsets))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks on each worker."""
    return TextEncoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(
                character.isspace() or character in _PUNCTUATION
                for character in token["content"]
            )
            for token in definition.get("added_tokens", [])
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, from 0 through ``len(data)``, that are guaranteed token boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_non_ascii] = ~_SPACE_PREFIXES[data[after_non_ascii - 2]]
    after_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    for mark in _PUNCTUATION:
        is_boundary[1:-1] |= after_letter & (next_bytes == ord(mark))
    return is_boundary


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _as_list(values: pa.LargeBinaryArray) -> list[bytes]:
    """Convert to a list via NumPy. Several times faster than ``to_pylist``, which wraps each value in a scalar."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the total length."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
