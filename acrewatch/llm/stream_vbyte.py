"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored in separate control bytes.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). Each integer takes one to four little-endian data bytes.
Each control byte stores the lengths of four integers, two bits each, starting from the least significant bits.
"""

from __future__ import annotations

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# Maps each control byte to a mask of which of its four integers' 16 bytes are stored in the data stream.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8).compress(
        _stored_byte_mask(control, len(values))
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers, using one table lookup per control byte to position the data bytes."""
    positions = np.flatnonzero(_stored_byte_mask(control, count))
    if len(positions) != len(data):
        raise ValueError("The control bytes do not match the data bytes")
    decoded = np.zeros(4 * count, np.uint8)
    decoded[positions] = data
    return decoded.view("<u4")
