"""Payload search: exact and approximate byte-pattern tests on binary columns.

Exact search is Spark's ``contains`` on binary operands, which compares bytes
(never characters), so a pattern can match inside a multi-byte UTF-8
sequence.  A search range that is negative or runs past the end of the value
matches nothing; it is never shortened.

Approximate search keeps a value when some non-empty run of its bytes can be
turned into the pattern with at most ``k`` single-byte insertions, deletions
or substitutions.  It is evaluated in two steps:

1. a prefilter: split the pattern into ``k + 1`` disjoint pieces; any match
   within ``k`` edits leaves at least one piece intact, so the value must
   contain one of them exactly (pigeonhole);
2. verification of the survivors with Myers' bit-parallel edit-distance
   search, run by an Arrow-batched pandas UDF over whole batches at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.functions.edit_distance import within_edits

SEARCH_COLUMNS = ["file_id", "offset", "protocol", "src_ip", "src_port", "dst_ip", "dst_port"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_range(value: Column | str, offset: int = 0, length: int | None = None) -> Column:
    """Bytes ``offset .. offset + length - 1`` of ``value``; NULL when the range is invalid.

    ``length=None`` means to the end.  A negative offset or length, or a range
    that runs past the end of the value, gives NULL (no match).
    """
    v = _col(value)
    if offset < 0 or (length is not None and length < 0):
        return F.lit(None).cast("binary")
    if offset == 0 and length is None:
        return v
    n = F.octet_length(v)
    if length is None:
        return F.when(n >= offset, v.substr(F.lit(offset + 1), n - offset))
    return F.when(n >= offset + length, v.substr(F.lit(offset + 1), F.lit(length)))


def contains_bytes(value: Column | str, pattern: Column | bytes) -> Column:
    """True when ``value`` holds ``pattern`` as a contiguous byte run (empty patterns always match)."""
    p = F.lit(bytearray(pattern)) if isinstance(pattern, (bytes, bytearray)) else pattern
    return F.contains(_col(value), p)


def _pieces(pattern: Column, k: int) -> list[Column]:
    """The ``k + 1`` disjoint pieces of ``pattern`` used by the prefilter."""
    m = F.octet_length(pattern)
    bounds = [F.floor(m * j / (k + 1)).cast("int") for j in range(k + 2)]
    return [pattern.substr(bounds[j] + 1, bounds[j + 1] - bounds[j]) for j in range(k + 1)]


def approx_prefilter(value: Column | str, pattern: Column | bytes, k: int) -> Column:
    """Necessary condition of :func:`approx_contains`, in built-in expressions only.

    True for a non-empty value when the pattern is at most ``k`` bytes, or
    when the value holds one of the ``k + 1`` pieces of the pattern exactly
    (each piece is non-empty once the pattern is longer than ``k``).  Cheap
    enough for a join condition; it keeps every true match and drops most
    non-matches.  ``value`` is referenced as few times as possible, since it
    is often a large decoding expression that Catalyst inlines.
    """
    if k < 0:
        raise ValueError("k must be at least 0")
    v = _col(value)
    if isinstance(pattern, (bytes, bytearray)):
        if len(pattern) <= k:
            return F.octet_length(v) > 0
        pieces = [bytes(pattern[i * len(pattern) // (k + 1):(i + 1) * len(pattern) // (k + 1)]) for i in range(k + 1)]
        return reduce(lambda a, b: a | b, [F.contains(v, F.lit(bytearray(x))) for x in dict.fromkeys(pieces)])
    if k == 0:
        return (F.octet_length(v) > 0) & F.contains(v, pattern)
    any_piece = reduce(lambda a, b: a | b, [F.contains(v, piece) for piece in _pieces(pattern, k)])
    return F.when(F.octet_length(pattern) <= k, F.octet_length(v) > 0).otherwise(any_piece)


def approx_contains(value: Column | str, pattern: Column | bytes, k: int) -> Column:
    """True when some non-empty run of ``value`` is within ``k`` edits of ``pattern``.

    An empty value never matches.  For ``k = 0`` this is exact byte
    containment (built-in).  For ``k > 0`` the built-in prefilter runs first
    and the exact test is the Arrow-batched matcher of
    ``packetlens.functions.edit_distance``; a Python UDF cannot sit in a join
    condition, so joins use :func:`approx_prefilter` and filter with this.
    """
    if k == 0:
        return approx_prefilter(value, pattern, 0)
    v = _col(value)
    p = F.lit(bytearray(pattern)) if isinstance(pattern, (bytes, bytearray)) else pattern
    # Top-level conjuncts: Spark filters on the prefilter before calling Python.
    return F.coalesce(approx_prefilter(v, pattern, k), F.lit(False)) & within_edits(v, p, k)


def search(packets: DataFrame, pattern: bytes, offset: int = 0, length: int | None = None, column: str = "payload") -> DataFrame:
    """Inspectable packets whose payload range holds ``pattern`` exactly.

    ``packets`` are decoded packet rows; only ``status = 'ok'`` rows take part.
    """
    rng = search_range(column, offset, length)
    hit = F.coalesce(contains_bytes(rng, pattern), F.lit(False))
    return packets.filter((F.col("status") == "ok") & hit)


def search_approx(
    packets: DataFrame, pattern: bytes, k: int, offset: int = 0, length: int | None = None, column: str = "payload"
) -> DataFrame:
    """Inspectable packets whose payload range holds ``pattern`` within ``k`` edits (``len(pattern) >= 1``)."""
    if len(pattern) < 1:
        raise ValueError("approximate search needs a pattern of at least one byte")
    rng = search_range(column, offset, length)
    return packets.filter((F.col("status") == "ok") & approx_contains(rng, pattern, k))


def payload_search_sql(pattern: bytes) -> str:
    """Reference statement in DuckDB SQL for :func:`search` over the whole payload.

    Payload and pattern are compared as hex text with a space after each byte
    (DuckDB has no byte-wise ``contains`` on BLOBs).
    """
    from packetlens.operators.decode import PACKETS_CTE
    from packetlens.sources.captures import SCAN_CTE

    spaced = "".join(f"{b:02X} " for b in pattern)
    return f"""WITH {SCAN_CTE}{PACKETS_CTE}
SELECT file_id, "offset", protocol, src_ip, src_port, dst_ip, dst_port FROM packets
WHERE status = 'ok' AND contains(regexp_replace(hex(payload), '(..)', '\\1 ', 'g'), '{spaced}')"""


# Reference statement for the SMB signature search (hex FF534D42).
SMB_PAYLOAD_SEARCH_SQL = payload_search_sql(bytes.fromhex("FF534D42"))
