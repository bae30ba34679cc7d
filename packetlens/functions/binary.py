"""Column expressions that read fixed-width fields out of binary columns.

All of them are built-in Spark expressions (``substr``, ``hex``, ``conv``),
so they run inside whole-stage generated code.  Offsets count from 0, as in
protocol specifications; Spark's ``substr`` counts from 1, which the helpers
hide.  Every reader returns NULL when the field lies (partly) past the end of
the value, because ``substr`` silently returns fewer bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v: Column | int) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def byte_length(b: Column | str) -> Column:
    """Number of bytes of a binary value."""
    return F.octet_length(_col(b))


def uint_be_at(b: Column | str, offset: Column | int, width: int) -> Column:
    """Big-endian unsigned integer of ``width`` bytes at ``offset``, with no length check.

    Converts only the field's own bytes, so a field referenced many times
    (Catalyst inlines decoded columns into pushed-down filters) stays cheap.
    Callers guard the offset.
    """
    return F.conv(F.hex(_col(b).substr(_lit(offset) + 1, F.lit(width))), 16, 10).cast("long")


def dotted_quad_at(b: Column | str, offset: Column | int) -> Column:
    """IPv4 address at byte ``offset`` of a binary value as dotted decimal text (no length check)."""
    off = _lit(offset)
    return F.concat_ws(".", *[uint_be_at(b, off + i, 1).cast("string") for i in range(4)])


def uint_le(b: Column | str, offset: int, width: int) -> Column:
    """Little-endian unsigned integer of ``width`` bytes at ``offset``; NULL past the end."""
    b = _col(b)
    # Reassemble the bytes in reverse order as hex, then convert base 16.
    digits = [F.hex(F.substring(b, offset + i + 1, 1)) for i in reversed(range(width))]
    value = F.conv(F.concat(*digits), 16, 10).cast("long")
    return F.when(byte_length(b) >= offset + width, value)


def lower_hex(b: Column | str) -> Column:
    """Lower-case hex text of a binary value, two digits per byte."""
    return F.lower(F.hex(_col(b)))
