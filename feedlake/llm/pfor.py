"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski, Héman, Nes and Boncz, ICDE 2006).

Values are split into blocks of 128. Each block stores its minimum and bit-packs each value's delta from it, using
the bit width of the chosen percentile of those deltas. The high bits of larger deltas go to an exception list.

Layout, all little-endian:

    header      value count u64, exception count u64, bytes per exception u64
    index       per block: first plane u32, first exception u32, minimum u32; then one sentinel entry
    planes      per block and bit, least significant first: that bit of all 128 deltas, in 16 bytes
    positions   per exception: its position within the block, u8
    high bits   per exception

A block's bit width and exception count are the differences between adjacent index entries, so any range of values
can be decoded without reading the other blocks.
"""

import struct

import numpy as np

from feedlake.llm.batches import lengths_to_offsets, offsets_to_row_indices

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_FORMAT = "<QQQ"
INDEX_ENTRY_DTYPE = np.dtype(
    [("plane", "<u4"), ("exception", "<u4"), ("minimum", "<u4")]
)


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode values with bit widths that fit at least ``percentile`` percent of each block without exceptions."""
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    block_mins = blocks.min(axis=1)
    blocks -= block_mins[:, None]
    percentile_deltas = np.sort(blocks, axis=1)[
        :, max(0, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1)
    ]
    bit_widths = np.frexp(percentile_deltas)[1].astype(np.uint32)

    plane_offsets = lengths_to_offsets(bit_widths)
    planes = np.empty((plane_offsets[-1], PLANE_BYTES), np.uint8)
    for bit in range(bit_widths.max(initial=0)):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        active_blocks = np.flatnonzero(bit_widths > bit)
        plane = np.packbits(byte & 1 << bit % 8, bitorder="little").reshape(
            -1, PLANE_BYTES
        )
        planes[plane_offsets[active_blocks] + bit] = plane[active_blocks]

    blocks >>= bit_widths[:, None]
    exception_indices = np.flatnonzero(blocks > 0)
    high_bits = blocks.ravel()[exception_indices]
    bytes_per_exception = np.min_scalar_type(high_bits.max(initial=0)).itemsize
    index = np.zeros(len(blocks) + 1, INDEX_ENTRY_DTYPE)
    index["plane"], index["minimum"][:-1] = plane_offsets, block_mins
    index["exception"] = np.searchsorted(
        exception_indices, BLOCK_SIZE * np.arange(len(index))
    )
    sections = (
        index,
        planes,
        (exception_indices % BLOCK_SIZE).astype(np.uint8),
        high_bits.astype(f"<u{bytes_per_exception}"),
    )
    return b"".join(
        [
            struct.pack(
                HEADER_FORMAT, len(values), len(exception_indices), bytes_per_exception
            ),
            *(s.tobytes() for s in sections),
        ]
    )


def decode(
    encoded: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode ``values[start:stop]``, reading only the blocks that overlap the range."""
    num_values, index, planes, positions, high_bits = _parse_sections(encoded)
    stop = num_values if stop is None else min(stop, num_values)
    index = index[min(start, stop) // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
    bit_widths = np.diff(index["plane"])

    blocks = np.zeros((len(bit_widths), BLOCK_SIZE), np.uint32)
    for base_bit in range(0, bit_widths.max(initial=0), 8):
        byte = np.zeros(blocks.size, np.uint8)
        for bit in range(base_bit, min(base_bit + 8, bit_widths.max())):
            plane = np.zeros((len(bit_widths), PLANE_BYTES), np.uint8)
            active_blocks = np.flatnonzero(bit_widths > bit)
            plane[active_blocks] = planes[index["plane"][active_blocks] + bit]
            byte |= np.unpackbits(plane, bitorder="little") * np.uint8(
                1 << bit - base_bit
            )
        blocks |= byte.reshape(blocks.shape).astype(np.uint32) << base_bit

    exception_slice = slice(index["exception"][0], index["exception"][-1])
    exception_blocks = offsets_to_row_indices(index["exception"])
    blocks[exception_blocks, positions[exception_slice]] |= (
        high_bits[exception_slice].astype(np.uint32) << bit_widths[exception_blocks]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: max(0, stop - start)]


def _parse_sections(
    encoded: bytes | memoryview,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    num_values, num_exceptions, bytes_per_exception = struct.unpack_from(
        HEADER_FORMAT, encoded
    )
    offset = struct.calcsize(HEADER_FORMAT)
    index = np.frombuffer(
        encoded, INDEX_ENTRY_DTYPE, -(-num_values // BLOCK_SIZE) + 1, offset
    )
    planes = np.frombuffer(
        encoded, np.uint8, int(index["plane"][-1]) * PLANE_BYTES, offset + index.nbytes
    )
    offset += index.nbytes + planes.nbytes
    positions = np.frombuffer(encoded, np.uint8, num_exceptions, offset)
    high_bits = np.frombuffer(
        encoded, f"<u{bytes_per_exception}", num_exceptions, offset + num_exceptions
    )
    return num_values, index, planes.reshape(-1, PLANE_BYTES), positions, high_bits
