"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, two bits per integer and four integers per control byte,
least significant bits first. Decoding is therefore branchless: a lookup table maps control bytes to lengths.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS_BY_CONTROL = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS_BY_CONTROL = (256 ** _LENGTHS_BY_CONTROL.astype(np.int64) - 1).astype("<u4")
_USED_BYTES_BY_CODE = np.tri(4, dtype=bool)


def control_size(n_values: int) -> int:
    """Return the number of control bytes needed for ``n_values`` integers."""
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for n_bytes in (1, 2, 3):
        codes[: len(values)] += values >= 256**n_bytes
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_mask = _USED_BYTES_BY_CODE.take(codes[: len(values)], axis=0).ravel()
    return control.tobytes(), values.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes, n_values: int) -> np.ndarray:
    """Decode ``n_values`` integers from the output of :func:`encode`."""
    control_bytes = np.frombuffer(control, np.uint8)
    lengths = _LENGTHS_BY_CONTROL.take(control_bytes, axis=0).ravel()[:n_values]
    if len(lengths) != n_values or lengths.sum() != len(data):
        raise ValueError("the control bytes do not describe the data")
    uint32_at_offset = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return (
        uint32_at_offset[offsets]
        & _MASKS_BY_CONTROL.take(control_bytes, axis=0).ravel()[:n_values]
    )
