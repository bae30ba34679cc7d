"""Approximate substring matching within ``k`` edits, vectorised over Arrow batches.

``within_edits(value, pattern, k)`` is true when some non-empty contiguous
run of ``value`` can be turned into ``pattern`` by at most ``k`` single-byte
insertions, deletions or substitutions.  An empty value never matches.

The test is Sellers' approximate string matching (edit distance where the
match may start anywhere in the value) computed with Myers' bit-parallel
algorithm: one machine word holds a column of the dynamic-programming
table, so each value byte costs a dozen word operations.  The rows of an
Arrow batch are processed together: numpy holds one word per row and steps
through the byte positions of all rows at once.  Patterns longer than 64
bytes use Python integers as arbitrarily long words, row by row.

It is meant as the verification step after a cheap exact prefilter (see
``packetlens.operators.search``), so it sees only the candidate pairs.  It
also narrows each value to the windows that can hold a match: split the
pattern of length ``m`` into ``k + 1`` disjoint pieces; a match leaves one
piece intact, and it then lies within ``m + 3k`` bytes around an exact
occurrence of that piece.  Only the merged windows are searched, unless
they would cover a good part of the value anyway.  For ``k = 1`` the bytes beside
an intact piece are compared directly.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it elsewhere
    cloudpickle = None

# Ship this module's code with the UDF, so executors need only numpy and
# pandas, not an installed copy of the package.
if cloudpickle is not None and hasattr(cloudpickle, "register_pickle_by_value"):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_BITS = 64
SCALAR_TAIL_ROWS = 16  # below this many running rows, per-row Python beats numpy's per-step overhead
MAX_WINDOWS = 256  # beyond this many piece occurrences a value is searched whole


def _as_bytes(v) -> bytes | None:
    if v is None or (isinstance(v, float) and v != v):
        return None
    return bytes(v)


def _match_long(text: bytes, pattern: bytes, k: int) -> bool:
    """Myers' search with Python integers as bit vectors (any pattern length)."""
    m = len(pattern)
    mask = (1 << m) - 1
    top = 1 << (m - 1)
    peq: dict[int, int] = {}
    for i, b in enumerate(pattern):
        peq[b] = peq.get(b, 0) | (1 << i)
    pv, mv, score = mask, 0, m
    for b in text:
        eq = peq.get(b, 0)
        xv = eq | mv
        xh = ((((eq & pv) + pv) & mask) ^ pv) | eq
        ph = mv | (~(xh | pv) & mask)
        mh = pv & xh
        if ph & top:
            score += 1
        elif mh & top:
            score -= 1
        ph = (ph << 1) & mask
        mh = (mh << 1) & mask
        pv = mh | (~(xv | ph) & mask)
        mv = ph & xv
        if score <= k:
            return True
    return False


def _match_batch(texts: list[bytes], patterns: list[bytes], ks: np.ndarray) -> np.ndarray:
    """Myers' search for many (text, pattern) pairs with patterns of 1..64 bytes.

    All texts sit in one flat byte array; step ``j`` reads byte ``j`` of every
    row still running.  A row leaves as soon as it matches or its text ends,
    so the work is the total length of the texts, not rows times the
    longest text.  Bit masks are built once per distinct pattern.
    """
    b = len(texts)
    found = np.zeros(b, dtype=bool)
    lengths = np.fromiter((len(t) for t in texts), dtype=np.int64, count=b)
    flat = np.frombuffer(b"".join(texts), dtype=np.uint8)
    starts = np.zeros(b, dtype=np.int64)
    np.cumsum(lengths[:-1], out=starts[1:])

    index: dict[bytes, int] = {}
    which = np.empty(b, dtype=np.int64)
    for r, p in enumerate(patterns):
        which[r] = index.setdefault(p, len(index))
    peq = np.zeros((len(index), 256), dtype=np.uint64)
    plen = np.zeros(len(index), dtype=np.int64)
    for p, i in index.items():
        plen[i] = len(p)
        for pos, byte in enumerate(p):
            peq[i, byte] |= np.uint64(1 << pos)

    one, zero = np.uint64(1), np.uint64(0)
    m = plen[which]
    top = np.left_shift(one, (m - 1).astype(np.uint64))
    pv = np.where(m == WORD_BITS, ~zero, np.left_shift(one, m.astype(np.uint64)) - one)
    mv = np.zeros(b, dtype=np.uint64)
    score = m.copy()
    rows = np.arange(b)
    k = ks.astype(np.int64)
    j = 0
    while rows.size > SCALAR_TAIL_ROWS:
        eq = peq[which, flat[starts + j]]
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph = mv | ~(xh | pv)
        mh = pv & xh
        score += ((ph & top) != zero).astype(np.int64) - ((mh & top) != zero).astype(np.int64)
        ph = ph << one
        mh = mh << one
        pv = mh | ~(xv | ph)
        mv = ph & xv
        hit = score <= k
        j += 1
        running = ~hit & (lengths > j)
        if hit.any():
            found[rows[hit]] = True
        if not running.all():
            rows, which, starts, lengths = rows[running], which[running], starts[running], lengths[running]
            top, pv, mv, score, k = top[running], pv[running], mv[running], score[running], k[running]
    # The last few long texts would step alone through numpy; finish them one by one.
    for r, kr in zip(rows.tolist(), k.tolist()):
        found[r] = _match_long(texts[r], patterns[r], kr)
    return found


def match_windows(text: bytes, pattern: bytes, k: int) -> list[tuple[int, int]]:
    """Merged ``[start, end)`` ranges of ``text`` that hold every match within ``k`` edits.

    Requires ``len(pattern) > k``.  Empty when no piece of the pattern occurs
    (no match is possible); the whole text when the windows would cover a
    good part of it anyway.
    """
    m, n = len(pattern), len(text)
    width = m + 3 * k
    most = min(MAX_WINDOWS, n // (4 * width))
    spans: list[tuple[int, int]] = []
    for j in range(k + 1):
        lo, hi = j * m // (k + 1), (j + 1) * m // (k + 1)
        piece = pattern[lo:hi]
        i = text.find(piece)
        while i >= 0:
            if len(spans) >= most:
                return [(0, n)]
            spans.append((max(0, i - lo - k), min(n, i - lo + m + 2 * k)))
            i = text.find(piece, i + 1)
    spans.sort()
    merged: list[tuple[int, int]] = []
    for a, b in spans:
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], b))
        else:
            merged.append((a, b))
    return merged


def _starts_within_one_edit(text: bytes, pattern: bytes) -> bool:
    """Whether ``text`` begins with ``pattern`` changed by at most one edit."""
    same = 0
    for a, b in zip(text, pattern):
        if a != b:
            break
        same += 1
    behind = pattern[same + 1:]
    return same == len(pattern) or text.startswith((behind, pattern[same:]), same + 1) or text.startswith(behind, same)


def _within_one_edit(text: bytes, pattern: bytes) -> bool:
    """The test for ``k = 1`` and at least two bytes of pattern: one half is whole, the other lies beside it."""
    half = len(pattern) // 2
    left, right = pattern[:half], pattern[half:]
    at = text.find(left)
    while at >= 0:
        if _starts_within_one_edit(text[at + half : at + len(pattern) + 1], right):
            return True
        at = text.find(left, at + 1)
    mirrored = left[::-1]
    at = text.find(right)
    while at >= 0:
        if _starts_within_one_edit(text[max(at - half - 1, 0) : at][::-1], mirrored):
            return True
        at = text.find(right, at + 1)
    return False


def match_within_edits(values: pd.Series, patterns: pd.Series, ks: pd.Series) -> pd.Series:
    """Row-wise approximate containment over pandas Series (nulls give False)."""
    n = len(values)
    out = np.zeros(n, dtype=bool)
    seg_row, seg_t, seg_p, seg_k = [], [], [], []
    for r, (t, p, k) in enumerate(zip(values, patterns, ks)):
        t, p = _as_bytes(t), _as_bytes(p)
        if t is None or p is None or k is None or pd.isna(k) or len(t) == 0:
            continue
        k = int(k)
        if k < 0:
            continue
        if len(p) <= k:
            out[r] = True
            continue
        if len(t) < len(p) - k:
            continue
        if k == 1:
            out[r] = _within_one_edit(t, p)
            continue
        for a, b in match_windows(t, p, k):
            if len(p) <= WORD_BITS:
                seg_row.append(r)
                seg_t.append(t[a:b])
                seg_p.append(p)
                seg_k.append(k)
            elif _match_long(t[a:b], p, k):
                out[r] = True
                break
    if seg_row:
        found = _match_batch(seg_t, seg_p, np.asarray(seg_k, dtype=np.int64))
        np.logical_or.at(out, np.asarray(seg_row), found)
    return pd.Series(out)


_within_edits_udf = F.pandas_udf(match_within_edits, BooleanType())


def within_edits(value: Column, pattern: Column, k: int | Column) -> Column:
    """Spark column: ``value`` holds ``pattern`` within ``k`` edits (Arrow-batched)."""
    kc = F.lit(k) if isinstance(k, int) else k
    return _within_edits_udf(value, pattern, kc.cast("long"))
