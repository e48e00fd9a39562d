"""Message bytes as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown instead of a preview when a message has no value (a tombstone).
NULL_VALUE_PLACEHOLDER = "<valor nulo>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Value bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    Null stays null and zero bytes give the empty string.  Valid text is
    returned byte for byte, so white space, accents and emoji survive.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for a null value)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def payload_preview(
    value: Column | str, n: int = 100, placeholder: str = NULL_VALUE_PLACEHOLDER
) -> Column:
    """The first ``n`` code points of the decoded value, or a placeholder."""
    return F.coalesce(F.substring(decode_utf8(value), 1, n), F.lit(placeholder))
