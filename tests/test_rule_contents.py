"""Rules with several contents, compared with trying all places (all rules and packets are made up)."""

from __future__ import annotations

import random
from itertools import product

from packetlens.operators.rule_contents import contents_fit

FIELDS = ["offset", "depth", "distance", "within"]


def _content(pattern: bytes, negated: bool = False, nocase: bool = False, **places: int) -> dict:
    return {"pattern": pattern, "negated": negated, "nocase": nocase, **{f: places.get(f) for f in FIELDS}}


def _by_trial(payload: bytes, contents: list[dict]) -> bool:
    def fits(c, at, before):
        end = at + len(c["pattern"])
        found = payload[at:end].lower() == c["pattern"].lower() if c["nocase"] else payload[at:end] == c["pattern"]
        ok = found and end <= len(payload) and at >= (c["offset"] or 0) and (c["depth"] is None or end <= (c["offset"] or 0) + c["depth"])
        if c["distance"] is not None or c["within"] is not None:
            start = before + (c["distance"] or 0)
            ok = ok and at >= start and (c["within"] is None or end <= start + c["within"])
        return ok

    places = range(len(payload) + 1)
    plain = [c for c in contents if not c["negated"]]
    for chosen in product(places, repeat=len(plain)):
        before, left, ok = 0, list(chosen), True
        for c in contents:
            if c["negated"]:
                ok = ok and not any(fits(c, at, before) for at in places)
            else:
                at = left.pop(0)
                ok = ok and fits(c, at, before)
                before = at + len(c["pattern"])
        if ok:
            return True
    return False


def test_equals_trying_all_places():
    rng = random.Random(5)
    seen = set()
    for _ in range(4000):
        payload = bytes(rng.choice(b"abA") for _ in range(rng.randint(0, 7)))
        contents = []
        for _ in range(rng.randint(1, 4)):
            pattern = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 2)))
            places = {f: rng.randint(-2 if f == "distance" else 0, 5) for f in FIELDS if rng.random() < 0.3}
            contents.append(_content(pattern, rng.random() < 0.3, rng.random() < 0.3, **places))
        folded = [{**c, "pattern": c["pattern"].lower()} if c["nocase"] else c for c in contents]
        expected = _by_trial(payload, contents)
        assert contents_fit(payload, folded) == expected, (payload, contents)
        seen.add(expected)
    assert seen == {True, False}
