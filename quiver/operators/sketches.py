"""Approximate aggregates for very large groups.

All use Spark's built-in mergeable sketches, which run as partial
aggregates: every task summarises its rows and only the sketches are
shuffled, so a hub with millions of followers costs a fixed-size buffer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.degrees import follower_counts

# 2**12 registers keep 95 % of the estimates for large accounts within 3 %
DISTINCT_REGISTERS = 12
# quantile sketch accuracy: rank error at most 1 / accuracy
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_followers(edges: DataFrame, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """``(id, followers)``: estimated distinct followers per followed account.

    Every task builds one HyperLogLog sketch per account and only sketches are
    shuffled, so a hub's millions of rows never meet in one task.  Repeated
    follows cannot raise an estimate.  ``registers`` is the binary logarithm of
    a sketch's size; small accounts come out exact or nearly so.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("src", registers))
    return edges.groupBy(F.col("dst").alias("id")).agg(sketch.alias("followers"))


def approx_follower_quantiles(edges: DataFrame, quantiles=DEFAULT_QUANTILES,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, followers)``: approximate quantiles of the follower-count distribution.

    Each answer is a follower count that occurs, with rank error at most
    ``1 / accuracy``.
    """
    counts = follower_counts(edges)
    qs = list(quantiles)
    agg = counts.agg(F.percentile_approx("followers", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("followers"))
    return agg.select(F.inline(pairs)).select(F.col("q").cast("double"),
                                              F.col("followers").cast("bigint"))


def frequent_tokens(tokens: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """``(token, n)``: tokens that make up at least ``share`` of all rows of ``tokens(token)``, and about how many rows.

    ``n`` is off by at most ``error`` of all rows, and so is the limit: tokens
    between ``share`` and ``share - error`` may be listed.  Every task keeps a
    frequent-items sketch of a fixed number of tokens, and sketches are merged, so
    memory doesn't grow with the number of different tokens.  Null tokens don't count.
    """
    # a sketch of m tokens is off by 3.5 / m of all rows at most; half the allowed error is left for the limit
    kept = 1 << math.ceil(math.log2(7 / error))
    listed = math.ceil(1 / (share - error))
    found = tokens.where(F.col("token").isNotNull()).agg(
        F.call_function("approx_top_k", F.col("token"), F.lit(listed), F.lit(kept)).alias("top"), F.count("*").alias("rows"))
    return found.select("rows", F.inline("top")).where(F.col("count") >= (share - error / 2) * F.col("rows")).select(
        F.col("item").alias("token"), F.col("count").alias("n"))
