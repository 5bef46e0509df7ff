"""Wrappers of web pages: regular expressions without unions, inferred by alignment.

A page is a stream of tokens, one for each text block: its open tags, and how many of
them are new since the block before.  Tokens that come
several times in a row are a repeated group.  A wrapper starts as the stream of one
page and is aligned with those of others: what both have stays, and each mismatch
becomes an optional group (Crescenzi, Mecca and Merialdo, "RoadRunner", VLDB 2001).
Every token of a group is a text slot; pages are aligned with the finished wrapper to
learn which slot each of their texts fills.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

# longest run of tokens that counts as one group when it repeats
GROUP_TOKENS = 4


class Group(NamedTuple):
    """Tokens of a wrapper that come together."""

    tokens: tuple[str, ...]
    optional: bool = False
    repeated: bool = False


def fold(tokens: tuple[str, ...]) -> list[Group]:
    """The groups of a page's tokens, repeats put together."""
    groups, at = [], 0
    while at < len(tokens):
        width = next((w for w in range(1, GROUP_TOKENS + 1) if tokens[at:at + w] == tokens[at + w:at + 2 * w]), 0)
        unit = tokens[at:at + max(width, 1)]
        end = at + len(unit)
        while width and tokens[end:end + width] == unit:
            end += width
        groups.append(Group(unit, repeated=width > 0))
        at = end
    return groups


def _regrouped(groups: list[Group], others: list[Group]) -> list[Group]:
    """``groups`` with single tokens put together where they make up a longer group of ``others``."""
    units = {group.tokens for group in others if len(group.tokens) > 1}
    found: list[Group] = []
    while units and len(found) < len(groups):
        at = len(found)
        unit = next((u for u in units if tuple(g.tokens for g in groups[at:at + len(u)]) == tuple((t,) for t in u)), None)
        if unit:
            parts = groups[at:at + len(unit)]
            groups = groups[:at] + [Group(unit, any(g.optional for g in parts), any(g.repeated for g in parts))] + groups[at + len(unit):]
        found.append(groups[at])
    return groups


def _matches(a: list[Group], b: list[Group]):
    return SequenceMatcher(None, [g.tokens for g in a], [g.tokens for g in b], autojunk=False).get_opcodes()


def merge(wrapper: list[Group], other: list[Group]) -> list[Group]:
    """The wrapper of all pages that either wrapper fits."""
    wrapper, other = _regrouped(wrapper, other), _regrouped(other, wrapper)
    merged = []
    for kind, a, b, c, d in _matches(wrapper, other):
        if kind == "equal":
            merged += [Group(x.tokens, x.optional or y.optional, x.repeated or y.repeated)
                       for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            merged += [group._replace(optional=True) for group in wrapper[a:b] + other[c:d]]
    return merged


@lru_cache(maxsize=10_000)
def slots(wrapper: tuple[Group, ...], tokens: tuple[str, ...]) -> list[int]:
    """The slot of ``wrapper`` that each token fills, -1 for tokens that don't fit.

    Slots are numbered through all groups of the wrapper.
    """
    first = [0]
    for group in wrapper:
        first.append(first[-1] + len(group.tokens))
    page = _regrouped(fold(tokens), list(wrapper))
    place = [-1] * len(page)
    for kind, a, b, c, d in _matches(list(wrapper), page):
        if kind == "equal":
            place[c:d] = range(a, b)
    found: list[int] = []
    for number, group in enumerate(page):
        at = place[number]
        unit = list(range(first[at], first[at + 1])) if at >= 0 else [-1] * len(group.tokens)
        while tuple(tokens[len(found):len(found) + len(unit)]) == group.tokens:
            found += unit
            if not group.repeated:
                break
    return found


def as_pattern(wrapper: list[Group]) -> str:
    """The wrapper as text, such as ``(ul/li)+ h1 (div)?``."""
    parts = []
    for group in wrapper:
        text = " ".join(group.tokens)
        mark = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[group[1:]]
        parts.append(f"({text}){mark}" if mark else text)
    return " ".join(parts)
