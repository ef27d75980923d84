"""Build a standard ZIP file from blocks that were compressed in separate tasks.

Deflate streams that end in a sync flush can be concatenated, and the combined CRC-32 can be
computed from the per-block CRCs. The task that writes a ZIP file therefore only copies compressed bytes.
"""

from __future__ import annotations

import copy
import struct
import zipfile
import zlib
from collections.abc import Container, Iterable
from typing import BinaryIO

from mirrorline.sources.folders import CHUNK_BYTES

# Constants of the ZIP and deflate formats.
_CRC_POLYNOMIAL = 0xEDB88320
_FINAL_EMPTY_BLOCK = b"\x03\x00"
_DATA_DESCRIPTOR_FLAG = 0x08
_DESCRIPTOR_SIGNATURE = b"PK\x07\x08"
_MAX_32_BIT_SIZE = 0xFFFFFFFE
_DEFAULT_EXTERNAL_ATTR = 0o100644 << 16


def deflate_block(raw_bytes: bytes) -> dict:
    """Compress one block, returning the compressed ``data`` with the ``crc`` and ``n_bytes`` of the input."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(raw_bytes) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return {"data": compressed, "crc": zlib.crc32(raw_bytes), "n_bytes": len(raw_bytes)}


def _multiply(left: int, right: int) -> int:
    """Multiply two bit-reflected polynomials modulo the CRC polynomial."""
    product = 0
    for bit in reversed(range(32)):
        if left >> bit & 1:
            product ^= right
        right = right >> 1 ^ (_CRC_POLYNOMIAL if right & 1 else 0)
    return product


def combine_crc(first_crc: int, second_crc: int, second_length: int) -> int:
    """Compute the CRC-32 of two concatenated byte strings from their CRCs and the length of the second."""
    shift = 1 << 23  # The polynomial x^8, which advances a CRC by one byte.
    while first_crc and second_length:
        if second_length & 1:
            first_crc = _multiply(shift, first_crc)
        shift = _multiply(shift, shift)
        second_length = second_length >> 1
    return first_crc ^ second_crc


def write_member(
    stream: BinaryIO, name: str, blocks: Iterable[dict]
) -> zipfile.ZipInfo:
    """Append a member built from :func:`deflate_block` results and return its central directory entry."""
    entry = zipfile.ZipInfo(name)
    entry.compress_type, entry.flag_bits, entry.external_attr = (
        zipfile.ZIP_DEFLATED,
        _DATA_DESCRIPTOR_FLAG,
        _DEFAULT_EXTERNAL_ATTR,
    )
    entry.header_offset, entry.CRC = stream.tell(), 0
    stream.write(entry.FileHeader(zip64=False))
    for block in blocks:
        entry.compress_size += stream.write(block["data"])
        entry.file_size += block["n_bytes"]
        entry.CRC = combine_crc(entry.CRC, block["crc"], block["n_bytes"])
    entry.compress_size += stream.write(_FINAL_EMPTY_BLOCK)
    struct_format = (
        "<LQQ"
        if max(entry.file_size, entry.compress_size) > _MAX_32_BIT_SIZE
        else "<LLL"
    )
    stream.write(
        _DESCRIPTOR_SIGNATURE
        + struct.pack(struct_format, entry.CRC, entry.compress_size, entry.file_size)
    )
    return entry


def copy_members(
    stream: BinaryIO, source: BinaryIO, exclude: Container[str]
) -> list[zipfile.ZipInfo]:
    """Append another ZIP file's members without decompressing them, keeping the last entry for each name."""
    with zipfile.ZipFile(source) as archive:
        start_offsets = sorted(entry.header_offset for entry in archive.infolist())
        end_offsets = dict(zip(start_offsets, [*start_offsets[1:], archive.start_dir]))
        entries = {
            entry.filename: copy.copy(entry)
            for entry in archive.infolist()
            if entry.filename not in exclude
        }
    for entry in entries.values():
        start = entry.header_offset
        end = end_offsets[entry.header_offset]
        entry.header_offset = stream.tell()
        source.seek(start)
        for offset in range(start, end, CHUNK_BYTES):
            stream.write(source.read(min(CHUNK_BYTES, end - offset)))
    return list(entries.values())


def write_directory(stream: BinaryIO, entries: Iterable[zipfile.ZipInfo]) -> None:
    """Finalize the ZIP file by writing the central directory for ``entries``."""
    with zipfile.ZipFile(stream, "w") as archive:
        archive.filelist.extend(entries)
