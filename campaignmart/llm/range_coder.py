"""Range coding of token ids in self-contained blocks (Martin, "Range encoding", 1979).

The ids in a block are split into equal-length lanes. Each lane has its own coder state, and all lanes share one
adaptive model, which is reset for every block. The block layout is as follows, with all integers little-endian::

    "CMRC", format version (u32), id count (u32), lane count (u32), table bytes (u32), CRC-32 of the ids as u32 (u32)
    table (zlib-compressed): delta-encoded distinct ids (u32 each), then each lane's digit count (u32 each)
    digits (u32 each) for lane 0, lane 1, ...
    CRC-32 of all the above (u32)
"""

import struct
import zlib

import numpy as np

from campaignmart.errors import DataError
from campaignmart.llm.context_model import ContextModel

MAGIC = b"CMRC"
VERSION = 1
LANE_IDS = 512

# The model's intervals must fit within the minimum coder range, which limits the number of distinct ids per block.
MAX_ALPHABET = (1 << 20) - 1

# The range stays between 2 ** 30 and 2 ** 62. If it drops lower, the coder renormalizes by emitting a 32-bit digit.
_FLOOR_BITS, _DIGIT_BITS = 30, 32
_FLOOR = 1 << _FLOOR_BITS
_FULL_RANGE = 1 << _FLOOR_BITS + _DIGIT_BITS

_HEADER = struct.Struct("<4s5I")
_CHECKSUM = struct.Struct("<I")


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids into a block."""
    ids = np.ascontiguousarray(ids, "<u4")
    is_used = np.zeros(int(ids.max()) + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used)
    if len(alphabet) > MAX_ALPHABET:
        raise ValueError(f"A block cannot hold more than {MAX_ALPHABET} distinct ids")
    n_lanes = -(-len(ids) // LANE_IDS)
    symbols = np.pad(
        (np.cumsum(is_used, dtype=np.int32) - 1)[ids], (0, -len(ids) % n_lanes)
    )
    digits, digit_counts = _encode_lanes(
        np.ascontiguousarray(symbols.reshape(n_lanes, -1).T), len(alphabet)
    )
    table = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), digit_counts]).astype("<u4"), 1
    )
    body = (
        _HEADER.pack(MAGIC, VERSION, len(ids), n_lanes, len(table), zlib.crc32(ids))
        + table
        + digits.tobytes()
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, raising :class:`DataError` if it is corrupt."""
    body = memoryview(block)[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if len(body) < _HEADER.size or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
        raise DataError(
            "A token block is damaged: its bytes do not match their checksum"
        )
    magic, version, n_ids, n_lanes, table_bytes, ids_checksum = _HEADER.unpack_from(
        body
    )
    if (magic, version) != (MAGIC, VERSION):
        raise DataError(f"Not a token block of format version {VERSION}")
    table = np.frombuffer(
        zlib.decompress(body[_HEADER.size : _HEADER.size + table_bytes]), "<u4"
    )
    alphabet = np.cumsum(table[:-n_lanes], dtype="<u4")
    digit_counts = table[-n_lanes:].astype(np.int64)
    digits = np.frombuffer(body, "<u4", offset=_HEADER.size + table_bytes).astype(
        np.int64
    )
    ids = alphabet[
        _decode_lanes(
            digits, digit_counts, -(-n_ids // n_lanes), len(alphabet)
        ).T.ravel()[:n_ids]
    ]
    if zlib.crc32(ids) != ids_checksum:
        raise DataError("A token block is damaged: its ids do not match their checksum")
    return ids


def _encode_lanes(
    symbol_matrix: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a symbol matrix of shape (steps, lanes) and return the concatenated digits and per-lane digit counts."""
    n_lanes = symbol_matrix.shape[1]
    max_digits = len(symbol_matrix) + 2
    model = ContextModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    digits = np.zeros(max_digits * n_lanes, np.int64)
    write_pos = np.arange(n_lanes)
    for symbols in symbol_matrix:
        model.predict()
        starts, widths = model.advance(symbols)
        range_size >>= model.total_bits
        low += range_size * starts
        range_size *= widths
        renorm_lanes = np.flatnonzero(range_size < _FLOOR)
        renorm_low = low[renorm_lanes]
        positions = write_pos[renorm_lanes]
        digits[positions] = renorm_low >> _FLOOR_BITS
        write_pos[renorm_lanes] = positions + n_lanes
        low[renorm_lanes] = (renorm_low & _FLOOR - 1) << _DIGIT_BITS
        range_size[renorm_lanes] <<= _DIGIT_BITS
    digits[write_pos] = low >> _FLOOR_BITS
    digits[write_pos + n_lanes] = (low & _FLOOR - 1) << _DIGIT_BITS - _FLOOR_BITS
    digit_counts = write_pos // n_lanes + 2
    digits_by_lane = digits.reshape(max_digits, n_lanes)[: digit_counts.max()].T
    return (
        _propagate_carries(
            digits_by_lane[np.arange(digit_counts.max()) < digit_counts[:, None]]
        ),
        digit_counts,
    )


def _propagate_carries(digits: np.ndarray) -> np.ndarray:
    """Carry each digit's overflow into the preceding digit. The first digit of a lane never overflows."""
    while (carries := digits >> _DIGIT_BITS).any():
        digits &= (1 << _DIGIT_BITS) - 1
        digits[:-1] += carries[1:]
    return digits.astype("<u4")


def _decode_lanes(
    digits: np.ndarray, digit_counts: np.ndarray, n_steps: int, alphabet_size: int
) -> np.ndarray:
    """Decode the output of :func:`_encode_lanes`. ``offset`` tracks the code value minus the encoder's ``low``."""
    extra_bits = _DIGIT_BITS - _FLOOR_BITS
    refills = (digits[:-1] & (1 << extra_bits) - 1) << _FLOOR_BITS | digits[
        1:
    ] >> extra_bits
    lane_starts = np.cumsum(digit_counts) - digit_counts
    offset = digits[lane_starts] << _FLOOR_BITS | digits[lane_starts + 1] >> extra_bits
    range_size = np.full(len(digit_counts), _FULL_RANGE)
    read_pos = lane_starts + 1
    model = ContextModel(alphabet_size, len(digit_counts))
    symbol_matrix = np.empty((n_steps, len(digit_counts)), np.int32)
    for symbols in symbol_matrix:
        model.predict()
        range_size >>= model.total_bits
        symbols[:] = model.symbols_at((offset // range_size).astype(np.int32))
        starts, widths = model.advance(symbols)
        offset -= range_size * starts
        range_size *= widths
        renorm_lanes = np.flatnonzero(range_size < _FLOOR)
        positions = read_pos[renorm_lanes]
        offset[renorm_lanes] = offset[renorm_lanes] << _DIGIT_BITS | refills[positions]
        read_pos[renorm_lanes] = positions + 1
        range_size[renorm_lanes] <<= _DIGIT_BITS
    return symbol_matrix
