"""Vectorised CRC-32 over many byte strings, using length-bucketed matrices.

Strings of equal length form a byte matrix, and one table lookup per column updates all their registers. Because CRC
is linear, long strings can also be split into rows: each row's register is advanced by the number of bytes after it,
and the results are XORed. This avoids one array operation per byte of the longest string.
"""

import numpy as np

from cohortwise.functions.arrays import groups, concat_ranges
from cohortwise.llm.batches import lengths_to_offsets

# Maximum number of columns in a byte matrix.
ROW_BYTES = 64

# The reflected CRC-32 polynomial, as in zlib, and the register's initial value and final XOR mask.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)


def crc32(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the unsigned CRC-32 of each string, given the concatenated bytes and Arrow-style offsets."""
    n_rows = np.maximum(-(-np.diff(offsets) // ROW_BYTES), 1)
    first_rows = lengths_to_offsets(n_rows)[:-1]
    rows_after = np.repeat(n_rows - 1, n_rows) - concat_ranges(0, n_rows)
    stops = np.repeat(offsets[1:], n_rows) - ROW_BYTES * rows_after
    starts = np.maximum(stops - ROW_BYTES, np.repeat(offsets[:-1], n_rows))

    registers = np.zeros(len(starts), np.uint32)
    registers[first_rows] = _ALL_ONES
    for length, rows in groups((stops - starts).astype(np.uint8)):
        registers[rows] = _update_registers(
            registers[rows], data[starts[rows] + np.arange(length)[:, None]]
        )
    return (
        np.bitwise_xor.reduceat(_advance_over_zeros(registers, rows_after), first_rows)
        ^ _ALL_ONES
    )


def _build_byte_table() -> np.ndarray:
    registers = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        registers = registers >> 1 ^ (registers & 1) * _POLYNOMIAL
    return registers


_BYTE_TABLE = _build_byte_table()


def _update_registers(registers: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Update all CRC registers with a byte matrix, one column at a time."""
    for column in columns:
        registers = (
            _BYTE_TABLE.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
        )
    return registers


def _advance_over_zeros(registers: np.ndarray, n_zero_rows: np.ndarray) -> np.ndarray:
    """Advance each register over its ``n_zero_rows`` rows of zero bytes, using repeated squaring.

    The shift operator is a linear map, stored as one lookup table for each of a register's four bytes.
    """

    def apply_shift(values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [
                table.take(values >> 8 * byte & 0xFF)
                for byte, table in enumerate(shift_tables)
            ]
        )

    byte_values = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    shift_tables = _update_registers(byte_values, np.zeros(ROW_BYTES, np.uint8))
    for bit in range(int(n_zero_rows.max(initial=0)).bit_length()):
        shift_idx = np.flatnonzero(n_zero_rows >> bit & 1)
        registers[shift_idx] = apply_shift(registers[shift_idx])
        shift_tables = apply_shift(shift_tables)
    return registers
