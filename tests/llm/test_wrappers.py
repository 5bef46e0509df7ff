"""Wrappers inferred from token streams made up for the test."""

from __future__ import annotations

from functools import reduce

from quiver.llm import wrappers


def inferred(*pages: str):
    return reduce(wrappers.merge, [wrappers.fold(tuple(page.split())) for page in pages])


def test_repeats_and_mismatches_become_groups():
    wrapper = inferred("nav li li li h p p", "nav li li h ad p", "nav li h p p p foot")
    assert wrappers.as_pattern(wrapper) == "nav (li)+ h (ad)? (p)+ (foot)?"


def test_runs_of_several_tokens_repeat_together():
    wrapper = inferred("h dt dd dt dd dt dd end", "h dt dd end")
    assert wrappers.as_pattern(wrapper) == "h (dt dd)+ end"
    assert wrappers.slots(tuple(wrapper), tuple("h dt dd dt dd end".split())) == [0, 1, 2, 1, 2, 3]


def test_tokens_before_a_slot_do_not_shift_it():
    wrapper = tuple(inferred("a li li h li", "x a li h li li"))
    short, long = (wrappers.slots(wrapper, tuple(page.split())) for page in ("a li h li", "x a li li li h li li"))
    assert short[1] == long[2] == long[4] and short[3] == long[6] == long[7] and short[1] != short[3]
    assert wrappers.slots(wrapper, ("a", "new", "h"))[1] == -1
    assert wrappers.slots(wrapper, ()) == []
