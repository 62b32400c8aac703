"""The ``.warc.zst`` binary format: a dictionary in a skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers from RFC 8878 and the Zstandard WARC proposal.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1

_DICTIONARY_BYTES = 32 * 1024
_MAX_DICTIONARY_BYTES = 128 << 20
_HEAD_BYTES = 64 * 1024
_HEADER_TERMINATOR = b"\r\n\r\n"
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class WarcFormatError(ValueError):
    """Raised when archive data is malformed."""


class Record(NamedTuple):
    """A WARC record decoded from one frame. Header field names are lowercase."""

    offset: int | None
    fields: dict[str, str]
    http_head: bytes | None = None
    payload: bytes | None = None
    error: str | None = None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        [_SUPPORTED_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"]
    )
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def start_archive(samples: Sequence[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``samples`` and return the archive's leading frame and its compressor."""
    # Repeat the samples if needed, since dictionary training fails when there are too few.
    samples = [sample[:_DICTIONARY_BYTES] for sample in samples] * -(
        -16 // len(samples)
    )
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=256, d=8, f=18
    )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    dictionary_frame = (
        struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    )


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcFormatError("truncated frame")
    return data


def _skip_bytes(stream: BinaryIO, size: int) -> None:
    for n_skipped in range(0, size, _HEAD_BYTES):
        _read_exact(stream, min(_HEAD_BYTES, size - n_skipped))


def _read_frame_remainder(stream: BinaryIO, max_bytes: int) -> tuple[bytes, int]:
    """Read to the frame's end using block headers, so corrupt content does not affect later frames.

    Returns the frame and its full length. Once ``max_bytes`` is exceeded, later blocks are discarded.
    """
    frame = bytearray(_FRAME_MAGIC + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    length, is_last = len(frame), False
    while not is_last:
        block = _read_exact(stream, 3)
        header = int.from_bytes(block, "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        size = header >> 3
        block += _read_exact(
            stream,
            (1 if block_type == _RUN_LENGTH_BLOCK else size)
            + 4 * has_checksum * is_last,
        )
        if length <= max_bytes:
            frame += block
        length += len(block)
    return frame, length


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcFormatError("frame too large")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _load_dictionary(dict_data: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(_FRAME_MAGIC):
        dict_data = _decompress(zstandard.ZstdDecompressor(), dict_data, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _SUPPORTED_VERSIONS:
        raise WarcFormatError("unknown WARC version")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise WarcFormatError("malformed header line")
        fields.setdefault(name.lower(), value.strip(" \t"))
    for name in _MANDATORY_FIELDS:
        if not fields.get(name):
            raise WarcFormatError(f"missing {name}")
    return fields


def _check_digest(declared_digest: str, content: bytes) -> None:
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise WarcFormatError("digest mismatch")


def _parse_record(offset: int, data: bytes) -> Record:
    header, _, body = data.partition(_HEADER_TERMINATOR)
    fields = _parse_fields(header)
    block = body[: -len(_HEADER_TERMINATOR)]
    if not body.endswith(_HEADER_TERMINATOR):
        raise WarcFormatError("missing record end")
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcFormatError("wrong content-length")
    _check_digest(fields.get("warc-block-digest", ""), block)
    http_head, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_HEADER_TERMINATOR)
    partial_markers = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if fields["warc-type"] != "revisit" and not partial_markers:
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(offset, fields, http_head, payload)


def _read_frame(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record:
    try:
        if max(len(frame), zstandard.frame_content_size(frame)) <= max_bytes:
            return _parse_record(offset, _decompress(decompressor, frame, max_bytes))
    except (WarcFormatError, zstandard.ZstdError) as error:
        return Record(offset, {}, error=str(error))
    try:
        header = (
            decompressor.stream_reader(frame)
            .read(_HEAD_BYTES)
            .partition(_HEADER_TERMINATOR)[0]
        )
        fields = _parse_fields(header)
    except (WarcFormatError, zstandard.ZstdError):
        fields = {}
    return Record(offset, fields, error="frame too large")


def read_records(stream: BinaryIO, max_bytes: int) -> Iterator[Record]:
    """Yield the records of an archive, holding one frame in memory at a time.

    An invalid record is yielded with ``error`` set, and one larger than ``max_bytes`` also keeps its
    header fields. If frame boundaries can no longer be determined, a single error record is yielded
    for the rest of the file.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            magic_number = int.from_bytes(magic, "little")
            if magic == _FRAME_MAGIC:
                frame, length = _read_frame_remainder(stream, max_bytes)
                yield _read_frame(offset, frame, decompressor, max_bytes)
                offset += length
            elif magic_number in _SKIPPABLE_MAGIC_RANGE:
                size = int.from_bytes(_read_exact(stream, 4), "little")
                if magic_number != _DICTIONARY_FRAME_MAGIC:
                    _skip_bytes(stream, size)
                elif size > _MAX_DICTIONARY_BYTES:
                    raise WarcFormatError("frame too large")
                else:
                    decompressor = _load_dictionary(
                        _read_exact(stream, size), _MAX_DICTIONARY_BYTES
                    )
                offset += 8 + size
            else:
                raise WarcFormatError("not a Zstandard frame")
    except (WarcFormatError, zstandard.ZstdError) as error:
        yield Record(offset, {}, error=str(error))
