"""Parse legacy ARC (versions 1 and 2) and WARC 1.1 records from byte streams, and serialize WARC records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# ARC header line fields by version. Old crawlers left unescaped spaces in URLs and content types.
_ARC_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>\S++) (?P<date>\d{8,17}) (?P<type>.*?)"
)
_ARC_HEADER_PATTERNS = {
    b"1": re.compile(_ARC_COMMON_FIELDS_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _ARC_COMMON_FIELDS_PATTERN
        + rb" (?:\d++|-) \S++ \S++ \d++ \S++ (?P<length>\d{1,18})\r?\n"
    ),
}
_HTTP_HEADERS_PATTERN = re.compile(rb"HTTP/\d.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_READ_CHUNK_BYTES = 2**24


class ArchiveError(ValueError):
    """Raised when an archive is malformed. Data after the error cannot be trusted."""


class ArcRecord(NamedTuple):
    """An ARC record and its index in the file. Each file starts with a version block, which has a ``filedesc:`` URL."""

    number: int
    url: str
    ip_address: str
    captured_at: datetime
    content_type: str
    block: bytes


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield all ARC records in order. Each version block determines the format of the header lines after it."""
    header_pattern = None
    for record_index, line in enumerate(_iter_record_start_lines(stream)):
        is_version_block = line.startswith(b"filedesc:")
        if not is_version_block and header_pattern is None:
            raise ArchiveError("The file doesn't begin with a version block.")
        header = _parse(
            _ARC_HEADER_PATTERNS[b"1"] if is_version_block else header_pattern,
            line,
            record_index,
        )
        block = _read_block(stream, int(header["length"]), record_index)
        if is_version_block:
            if not (
                header_pattern := _ARC_HEADER_PATTERNS.get(block.partition(b" ")[0])
            ):
                raise ArchiveError(
                    f"Record {record_index} declares an unknown ARC version."
                )
            header = _parse(header_pattern, line, record_index)
        elif stream.readline(2) not in (b"\n", b"\r\n", b""):
            raise ArchiveError(
                f"Record {record_index} doesn't end at its declared length."
            )
        ip_address, content_type = (
            " ".join(header[name].decode("latin-1").split()) for name in ("ip", "type")
        )
        captured_at = _parse_arc_timestamp(header["date"], record_index)
        yield ArcRecord(
            record_index,
            quote(header["url"], _URI_SAFE_CHARS),
            ip_address,
            captured_at,
            content_type,
            block,
        )


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block. Verifies SHA-1 block digests."""
    for record_index, line in enumerate(_iter_record_start_lines(stream)):
        if not line.startswith(b"WARC/"):
            raise ArchiveError(
                f"Record {record_index} doesn't begin with a WARC version."
            )
        fields, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and header_line[0] in " \t":
                fields[name.lower()] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                fields[name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ArchiveError(f"Record {record_index} declares no length.")
        block = _read_block(stream, int(fields["content-length"]), record_index)
        expected_digest = fields.get("warc-block-digest", "")
        if (
            expected_digest.startswith("sha1:")
            and len(expected_digest) == 37
            and expected_digest != digest(block)
        ):
            raise ArchiveError(f"Record {record_index} doesn't match its digest.")
        yield fields, block


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding its content length and block digest and omitting empty fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in all_fields.items() if value]
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP status line and headers (empty if absent) and its payload."""
    header_end = match.end() if (match := _HTTP_HEADERS_PATTERN.match(block)) else 0
    return block[:header_end], block[header_end:]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used in WARC headers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _iter_record_start_lines(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline():
        if not line.isspace():
            yield line


def _parse(
    header_pattern: re.Pattern[bytes], line: bytes, record_index: int
) -> re.Match[bytes]:
    if not (header := header_pattern.fullmatch(line)):
        raise ArchiveError(
            f"The header line of record {record_index} doesn't have the fields of its version."
        )
    return header


def _read_block(stream: BinaryIO, length: int, record_index: int) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length can't allocate more memory than the file's size."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
            raise ArchiveError(f"Record {record_index} is shorter than it declares.")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_arc_timestamp(digits: bytes, record_index: int) -> datetime:
    """Parse an ARC timestamp as UTC. Some timestamps omit the seconds, and others have fractional seconds."""
    padded = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:14]}").replace(
            tzinfo=UTC
        )
    except ValueError:
        raise ArchiveError(f"Record {record_index} has an impossible date.") from None
