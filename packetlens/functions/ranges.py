"""Reading the addresses and ports of rules as ranges of numbers.

Rule authors write blocks, ranges, lists, exceptions and variables::

    [10.0.0.0/8,!10.0.0.1]   1024:   !$HTTP_PORTS

Each of these stands for a set of numbers.  It is read into ascending ranges that
do not meet, so testing a packet is a comparison of numbers.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it elsewhere
    cloudpickle = None

# Ship this module's code with the UDF, so executors need only pandas.
if cloudpickle is not None and hasattr(cloudpickle, "register_pickle_by_value"):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

Ranges = list[tuple[int, int]]  # both ends included

LAST_ADDRESS, LAST_PORT = 2**32 - 1, 2**16 - 1

_PARTS = re.compile(r"[\[\],!]|[^\[\],!]+")
_ADDRESS = re.compile(r"0*([0-9]{1,3})\.0*([0-9]{1,3})\.0*([0-9]{1,3})\.0*([0-9]{1,3})(?:/0*([0-9]{1,2}))?")
_PORTS = re.compile(r"(?:0*([0-9]{1,5}))?(:?)(?:0*([0-9]{1,5}))?")

RANGES_TYPE = "array<struct<low:bigint,high:bigint>>"


def union(*sets: Ranges) -> Ranges:
    out: Ranges = []
    for low, high in sorted(r for s in sets for r in s):
        if out and low <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def inverse(ranges: Ranges, last: int) -> Ranges:
    """All numbers from 0 to ``last`` that are not in ``ranges``."""
    ends = [-1, *[x for r in ranges for x in r], last + 1]
    return [(a + 1, b - 1) for a, b in zip(ends[::2], ends[1::2]) if a + 1 < b]


def _list_ranges(entries: list[tuple[int, Ranges]], last: int) -> Ranges:
    """A list: its plain entries (all numbers, if there are none) without those marked ``!``."""
    plain = [r for marks, r in entries if not marks]
    barred = [r if marks % 2 else inverse(r, last) for marks, r in entries if marks]
    allowed = union(*plain) if plain else [(0, last)]
    return inverse(union(inverse(allowed, last), *barred), last)


def read_ranges(text: str, single: Callable[[str], Ranges | None], last: int) -> Ranges | None:
    """The numbers that ``text`` stands for; None if it cannot be read.

    ``single`` reads what is not a list or an exception.  Open lists are kept on
    a stack of their own, so they may be nested as deep as one likes.
    """
    open_lists: list[tuple[int, list[tuple[int, Ranges]]]] = []
    marks, value = 0, None
    for part in _PARTS.findall(text):
        if part in ",]":
            if value is None or not open_lists:
                return None
            open_lists[-1][1].append((marks, value))
            marks, value = 0, None
            if part == "]":
                marks, entries = open_lists.pop()
                value = _list_ranges(entries, last)
        elif value is not None:
            return None
        elif part == "!":
            marks += 1
        elif part == "[":
            open_lists.append((marks, []))
            marks = 0
        else:
            value = single(part)
            if value is None:
                return None
    if value is None or open_lists:
        return None
    return inverse(value, last) if marks % 2 else value


def single_address(text: str) -> Ranges | None:
    """``any``, an address, or an address with the length of its network part."""
    if text.lower() == "any":
        return [(0, LAST_ADDRESS)]
    found = _ADDRESS.fullmatch(text)
    if not found:
        return None
    *octets, bits = [None if g is None else int(g) for g in found.groups()]
    if max(octets) > 255 or (bits or 0) > 32:
        return None
    host = (1 << (32 - (32 if bits is None else bits))) - 1
    number = int.from_bytes(bytes(octets), "big")
    return [(number & ~host, number | host)]


def single_port(text: str) -> Ranges | None:
    """``any``, a port, or a range of which one end may be left out."""
    if text.lower() == "any":
        return [(0, LAST_PORT)]
    found = _PORTS.fullmatch(text)
    if not found or found[1] is None and found[3] is None:
        return None
    low = int(found[1] or 0)
    high = int(found[3] or LAST_PORT) if found[2] else low
    return [(low, high)] if low <= high <= LAST_PORT and (found[2] or found[3] is None) else None


def reader(single: Callable[[str], Ranges | None], last: int, variables: dict[str, str]) -> Callable[[str], Ranges | None]:
    """A function that reads tokens in which ``$NAME`` stands for the text of a variable.

    Variables may use others.  Those that cannot be read, or that lead back to
    themselves, are unknown.
    """
    known: dict[str, Ranges] = {}

    def value(text: str) -> Ranges | None:
        return known.get(text[1:]) if text.startswith("$") else single(text)

    # Each round reads the variables that need only known ones.
    while True:
        found = {name: ranges for name, text in variables.items() if name not in known and (ranges := read_ranges(text, value, last)) is not None}
        if not found:
            return lambda text: read_ranges(text, value, last)
        known |= found


def _ranges_of(token: Column, single: Callable[[str], Ranges | None], last: int, variables: dict[str, str]) -> Column:
    @F.pandas_udf(RANGES_TYPE)
    def ranges(tokens: pd.Series) -> pd.Series:
        read = reader(single, last, variables)
        seen = {t: None if t is None else read(t) for t in tokens.unique()}
        return tokens.map(lambda t: None if seen[t] is None else [{"low": a, "high": b} for a, b in seen[t]])

    return ranges(token)


def address_ranges(token: Column, variables: dict[str, str]) -> Column:
    """IPv4 addresses that a rule's address token stands for, as ranges; null if it cannot be read."""
    return _ranges_of(token, single_address, LAST_ADDRESS, variables)


def port_ranges(token: Column, variables: dict[str, str]) -> Column:
    """Ports that a rule's port token stands for, as ranges; null if it cannot be read."""
    return _ranges_of(token, single_port, LAST_PORT, variables)


def address_number(address: Column) -> Column:
    """Number of a dotted IPv4 address."""
    octet = lambda i: F.split_part(address, F.lit("."), F.lit(i + 1)).cast("bigint")
    return octet(0) * (1 << 24) + octet(1) * (1 << 16) + octet(2) * (1 << 8) + octet(3)


def in_ranges(number: Column, ranges: Column) -> Column:
    return F.exists(ranges, lambda r: (r["low"] <= number) & (number <= r["high"]))
