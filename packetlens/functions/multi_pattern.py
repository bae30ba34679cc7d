"""Find all of many byte patterns in a value in one pass.

The patterns are put into an Aho-Corasick automaton, which reads every byte of a
value once, however many patterns there are.  Testing each pattern by itself
takes time in proportion to their number.  Patterns that may be changed by a few edits
are found by their pieces, of which one must be whole, and then tested where the value
is at hand, so that it need not be copied for each of them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from packetlens.functions.edit_distance import match_within_edits

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it elsewhere
    cloudpickle = None

# Ship this module's code with the UDF, so executors need only pyarrow and pyahocorasick.
if cloudpickle is not None and hasattr(cloudpickle, "register_pickle_by_value"):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pieces(pattern: bytes, k: int) -> list[bytes]:
    """``k + 1`` parts of a pattern; whatever ``k`` single-byte edits change, they leave one of them whole."""
    ends = [i * len(pattern) // (k + 1) for i in range(k + 2)]
    return [pattern[a:b] for a, b in zip(ends, ends[1:])]


def finder(patterns: list[bytes], k: int = 0) -> Callable[[bytes], list[int]]:
    """A function that lists the places in ``patterns`` of those that a value holds, each once.

    With ``k > 0`` it lists those that the value may hold within ``k`` edits: it has
    one of their :func:`pieces`.  Patterns of at most ``k`` bytes need any byte.
    """
    import ahocorasick

    always = [i for i, p in enumerate(patterns) if not p]
    any_byte = [i for i, p in enumerate(patterns) if 0 < len(p) <= k]
    owners: dict[bytes, list[int]] = {}
    for i, pattern in enumerate(patterns):
        if len(pattern) > k:
            for piece in set(pieces(pattern, k)):
                owners.setdefault(piece, []).append(i)
    # Single bytes occur too often to be listed at every place.
    single = {piece[0]: found for piece, found in owners.items() if len(piece) == 1}
    automaton = ahocorasick.Automaton()
    for piece, found in owners.items():
        if len(piece) > 1:
            # In ISO-8859-1 every byte is one character.
            automaton.add_word(piece.decode("latin-1"), (piece, found))
    automaton.make_automaton()

    def find(value: bytes) -> list[int]:
        found = set(always)
        if value:
            found.update(any_byte)
        if single:
            for byte in single.keys() & set(value):
                found.update(single[byte])
        if len(automaton):
            for owned in dict(word for _, word in automaton.iter(value.decode("latin-1"))).values():
                found.update(owned)
        return list(found)

    return find


TESTED_AT_ONCE = 10_000  # pairs of a value and a pattern


def _within_edits(values: list[bytes | None], candidates: list[list[int]], patterns: list[bytes], k: int) -> list[list[int]]:
    """Of the ``candidates`` of each value, those that it holds within ``k`` edits; empty patterns are always held."""
    held: list[list[int]] = [[] for _ in values]
    pairs: list[tuple[int, int]] = []

    def test() -> None:
        found = match_within_edits([values[row] for row, _ in pairs], [patterns[i] for _, i in pairs], [k] * len(pairs))
        for (row, i), holds in zip(pairs, found.tolist()):
            if holds or not patterns[i]:
                held[row].append(i)
        pairs.clear()

    for row, places in enumerate(candidates):
        pairs += [(row, i) for i in places]
        if len(pairs) >= TESTED_AT_ONCE:
            test()
    test()
    return held


def patterns_in(
    value: Column, patterns: list[bytes], k: int = 0, fold_case: bool = False, groups: Column | None = None, members: dict[str, set[int]] | None = None
) -> Column:
    """Those of ``patterns`` that a binary value holds (array of binary); null for a null value.

    With ``k > 0``, those that it holds within ``k`` edits.
    With ``fold_case`` the bytes A-Z of the value count as lower case.  ``groups`` (array
    of string) limits a value to patterns of these groups, whose places ``members`` gives.
    """

    @F.arrow_udf("array<binary>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find, known, nothing = finder(patterns, k), pa.array(patterns, pa.binary()), set()
        for values, grouped in batches:
            texts = [v if v is None or not fold_case else v.lower() for v in values.to_pylist()]
            held = [[] if v is None else find(v) for v in texts]
            if members is not None:
                held = [[i for g in of or () for i in members.get(g, nothing).intersection(places)] for places, of in zip(held, grouped.to_pylist())]
                held = [list(set(places)) for places in held]
            if k > 0:
                held = _within_edits(texts, held, patterns, k)
            places = [i for found_here in held for i in found_here]
            ends = [0, *accumulate(map(len, held))]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), known.take(pa.array(places, pa.int32())))
            yield pc.if_else(values.is_valid(), lists, None) if values.null_count else lists

    return found(value, F.lit(None).cast("array<string>") if groups is None else groups)
