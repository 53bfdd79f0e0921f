"""Fixed-width bit packing for integers, least significant bit first.

Eight values fill a whole number of bytes, so every eighth value starts at the same bit offset
within a byte. Packing and unpacking therefore each take eight strided passes for any bit width.
"""

import numpy as np

MAX_BITS = 32


def packed_size(count: int, bit_width: int) -> int:
    """Return the number of bytes needed to store `count` values of `bit_width` bits."""
    return (count * bit_width + 7) // 8


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack values at `bit_width` bits each, zero-padding the last byte."""
    if not 1 <= bit_width <= MAX_BITS or int(values.max(initial=0)) >> bit_width:
        raise ValueError(
            f"The values do not fit in {bit_width} bits, or the width is not 1 to 32"
        )
    groups = np.pad(values, (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte_index in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte_index] |= shifted[:, byte_index]
    return packed.ravel()[: packed_size(len(values), bit_width)].tobytes()


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first `count` values as little-endian unsigned 32-bit integers."""
    if len(packed) < packed_size(count, bit_width):
        raise ValueError(
            f"{len(packed)} bytes cannot hold {count} values of {bit_width} bits"
        )
    padded = bytes(packed) + bytes(bit_width + 8)
    groups = np.empty(((count + 7) // 8, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        lane_view = np.ndarray(len(groups), "<u8", padded, byte_offset, (bit_width,))
        groups[:, lane] = lane_view >> shift & (1 << bit_width) - 1
    return groups.ravel()[:count]
