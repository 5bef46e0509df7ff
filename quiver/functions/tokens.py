"""Token extraction from separated text, kept byte for byte.

Tokens are never trimmed or normalised: ``'007'``, ``'7'`` and ``' 7'`` stay
three different tokens, as do precomposed and decomposed accents.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escaped(sep: str) -> str:
    return re.escape(sep)


def last_field(value: Column, sep: str = ",") -> Column:
    """The last non-empty ``sep`` field of ``value``.

    Trailing empty fields are removed and the last remaining field is kept.
    An empty text gives ``''``; a non-empty text made only of separators gives
    null (no token).
    """
    stripped = F.regexp_replace(value, f"(?:{_escaped(sep)})+\\z", "")
    token = F.substring_index(stripped, sep, -1)
    return F.when((value != "") & (stripped == ""), F.lit(None).cast("string")).otherwise(token)


def nonempty_fields(value: Column, sep: str = ",") -> Column:
    """Array of the non-empty ``sep`` fields of ``value``."""
    return F.filter(F.split(value, _escaped(sep), -1), lambda x: x != "")


def even_fields(value: Column, sep: str = ",") -> Column:
    """Array of the 2nd, 4th, 6th ... non-empty fields of ``value``."""
    return F.filter(nonempty_fields(value, sep), lambda x, i: i % 2 == 1)


def text_lines(body: Column) -> Column:
    """Array of the lines of ``body``, cut at ``\\n`` only; empty pieces kept."""
    return F.split(body, "\n", -1)
