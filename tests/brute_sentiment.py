"""A direct, row-at-a-time statement of the scoring rules, used as a test oracle."""

from __future__ import annotations

import math
import re
import unicodedata

_BLANK = re.compile(r"[\s\x1c-\x1f]+")


def _strip(tok: str) -> str:
    i, j = 0, len(tok)
    while i < j and not tok[i].isalnum():
        i += 1
    while j > i and not tok[j - 1].isalnum():
        j -= 1
    return tok[i:j]


def _caps(tok: str) -> bool:
    return (any(c.isupper() for c in tok)
            and not any(c.islower() or unicodedata.category(c) == "Lt" for c in tok))


def score(title: str, lexicon: dict, kinds: dict) -> float:
    toks = [t for t in (_strip(p) for p in _BLANK.split(title)) if len(t) >= 2]
    low = [t.lower() for t in toks]
    has_lower = any(any(c.islower() for c in t) for t in toks)
    contrast = next((i for i, t in enumerate(low) if kinds.get(t) == "contrast"), None)
    total, matched = 0.0, False
    for i, t in enumerate(low):
        if t not in lexicon:
            continue
        matched = True
        v = lexicon[t]
        if _caps(toks[i]) and has_lower:
            v += 0.733 if v >= 0 else -0.733
        for d, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d < 0:
                continue
            k = kinds.get(low[i - d])
            sign = 1.0 if v >= 0 else -1.0
            if k == "booster":
                v += sign * 0.293 * f
            elif k == "dampener":
                v -= sign * 0.293 * f
            if k == "negator":
                v *= -0.74
        if contrast is not None:
            if i < contrast:
                v *= 0.5
            elif i > contrast:
                v *= 1.5
        total += v
    if not matched:
        return 0.0
    if total != 0:
        bangs = min(title.count("!"), 4)
        q = title.count("?")
        amp = bangs * 0.292 + (0.96 if q > 3 else q * 0.18 if q >= 2 else 0.0)
        total += amp if total > 0 else -amp
    return round(total / math.sqrt(total * total + 15.0), 4)
