"""Base64 encoding and decoding of payloads, and safe names for their output files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    concat,
    left,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    unbase64,
    when,
)

# File systems allow 255 bytes per name; this leaves room for a suffix such as "_forecast.png".
_MAX_PLAIN_STEM_LENGTH = 242
_READABLE_PREFIX_LENGTH = 32


def strip_line_breaks(text: Column) -> Column:
    """Remove CR and LF from ``text``, preserving all other characters."""
    return replace(replace(text, lit("\r")), lit("\n"))


def to_base64(content: Column) -> Column:
    """Encode binary data or UTF-8 text as padded, single-line base64."""
    return strip_line_breaks(base64(content.cast("binary")))


def from_base64(payload: Column) -> Column:
    """Decode a standard, padded base64 payload, returning null for any other input."""
    is_valid = (octet_length(payload) % 4 == 0) & payload.rlike(
        r"\A[A-Za-z0-9+/]++={0,2}\z"
    )
    return when(is_valid, unbase64(payload))


def safe_file_stem(key: Column) -> Column:
    """Return a file stem that is unique to ``key`` and safe from path traversal.

    ASCII alphanumeric keys within the length limit are used as is. Any other key becomes a
    sanitized prefix, a hyphen and the key's SHA-256 digest.
    """
    prefix = left(
        regexp_replace(key, "[^A-Za-z0-9]", "x"), lit(_READABLE_PREFIX_LENGTH)
    )
    is_safe = key.rlike(rf"\A[A-Za-z0-9]{{1,{_MAX_PLAIN_STEM_LENGTH}}}\z")
    return when(is_safe, key).otherwise(concat(prefix, lit("-"), sha2(key, 256)))
