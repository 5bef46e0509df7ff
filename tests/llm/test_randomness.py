"""Which long tokens count as random, on names and keys made up for the test."""

from __future__ import annotations

import random
import string

import pytest

from quiver.llm import secrets

NAMES = ["com_example_project_utils_v2_helper", "user-profile-settings-page2-final", "my-very-long-branch-name-fix-123"]


def reported(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r["doc_id"] for r in secrets.find_secrets(rows).where("size(random) > 0").collect()}


def test_few_names_are_not_reported(spark):
    assert reported(spark, [*NAMES, "no token here"]) == set()


@pytest.mark.parametrize("size", [10, 10_000])
def test_keys_are_found_among_names(spark, size):
    draw = random.Random(size)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(size // 2)]
    words = ["order", "user", "page", "final", "settings", "branch", "report", "name", "client"]
    names = ["_".join(draw.choices(words, k=6)) + str(draw.randrange(100)) for _ in range(size - len(keys))]
    found = reported(spark, keys + names)
    assert sum(i < len(keys) for i in found) >= 0.85 * len(keys) - 1
    assert sum(i >= len(keys) for i in found) <= 0.1 * len(found)
