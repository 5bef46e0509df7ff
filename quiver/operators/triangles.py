"""Directed triangles: counts under three semantics, listings and per-edge support.

One enumeration serves them all.  The edge bag is folded into unordered
pairs ``{lo, hi}`` carrying the row count of each direction and of
self-loops (one aggregation, partial before the shuffle).  Vertices are
ordered by their number of distinct neighbours and every pair is oriented
from the lower to the higher end; each vertex then has few higher-ordered
neighbours, even a hub, so the wedge self-join stays balanced and the total
work is ``O(m^1.5)`` (the node-iterator++ scheme of Suri and Vassilvitskii,
"Counting triangles and the curse of the last reducer", WWW 2011).  A wedge
``a -> {x, y}`` closes when the pair ``{x, y}`` exists; the two possible
directed 3-cycles on ``{a, x, y}`` are read off the direction counts.

Walks that repeat a vertex need a self-loop and a mutual pair, so they are
summed in closed form from the oriented pairs instead of being enumerated:

* ``W`` (closed three-walks with multiplicity) = ``3*T + 3*S2 + S1``
* ``C`` (closed two-hop paths with distinct ends) = ``3*T + 2*S2``

where ``T`` is the weighted count of directed 3-cycles on distinct vertices,
``S1 = sum(loop^3)`` and ``S2 = sum over mutual pairs of
w(x->y) * w(y->x) * (loop(x) + loop(y))``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.paths import DEFAULT_MAX_BROADCAST_ROWS
from quiver.operators.skew import DEFAULT_HOT_ROWS, attach_by_key, expand_multiplicity, hot_key_rows
from quiver.session import written


@dataclass
class TriangleParts:
    """The frames every triangle query is derived from.

    ``oriented``: one row per unordered pair of distinct vertices,
    ``(a, b, w_ab, w_ba, deg_a, deg_b, wl_a, wl_b)`` with ``a`` before ``b``
    in degree order, direction row counts ``w_ab``/``w_ba`` (0 when absent)
    and self-loop counts ``wl``.  ``loops``: ``(id, wl)`` for vertices with a
    self-loop.  ``cycles``: one row per directed 3-cycle on distinct vertices,
    ``(v1, v2, v3, w12, w23, w31)`` with the row count of each edge.
    ``closed``: one row per triangle whatever the direction of its edges (see
    :func:`close_wedges`).
    """

    oriented: DataFrame
    loops: DataFrame
    cycles: DataFrame
    closed: DataFrame


def triangle_parts(edges: DataFrame, strategy: str = "shuffle",
                   hot_rows: int = DEFAULT_HOT_ROWS,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> TriangleParts:
    """Build the oriented pairs, self-loops and directed 3-cycles of ``edges``.

    The edges are read once: the folded pairs, the accounts' degrees and the
    oriented pairs are each written to the shared folder, and everything else
    is built from those.

    ``strategy="broadcast"`` replicates the oriented pair table to every task
    for both the wedge and the closing join when it has at most
    ``max_broadcast_rows`` rows; otherwise (or for ``"shuffle"``) both are
    shuffle joins.
    """
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    folded = written(edges.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.count(F.when(F.col("src") < F.col("dst"), 1)).alias("w_lh"),
        F.count(F.when(F.col("src") > F.col("dst"), 1)).alias("w_hl"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("wl")), "pairs")
    pairs = folded.where(F.col("lo") < F.col("hi")).select("lo", "hi", "w_lh", "w_hl")
    loops = folded.where(F.col("lo") == F.col("hi")).select(F.col("lo").alias("id"), "wl")

    ends = pairs.select(F.explode(F.array("lo", "hi")).alias("id"))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    vert = written(deg.join(loops, "id", "left").select(
        "id", "deg", F.coalesce(F.col("wl"), F.lit(0)).cast("bigint").alias("wl")), "accounts")
    hot, _ = hot_key_rows(vert, "deg", hot_rows)

    v_lo = vert.select(F.col("id").alias("lo_id"), F.col("deg").alias("deg_lo"),
                       F.col("wl").alias("wl_lo"))
    v_hi = vert.select(F.col("id").alias("hi_id"), F.col("deg").alias("deg_hi"),
                       F.col("wl").alias("wl_hi"))
    hot_lo = [tuple(r) for r in hot]
    with_lo = attach_by_key(pairs, v_lo, "lo", "lo_id", hot_lo)
    with_both = attach_by_key(with_lo, v_hi, "hi", "hi_id", hot_lo)

    lo_first = (F.col("deg_lo") < F.col("deg_hi")) | (
        (F.col("deg_lo") == F.col("deg_hi")) & (F.col("lo") < F.col("hi")))

    def pick(if_lo, if_hi):
        return F.when(lo_first, F.col(if_lo)).otherwise(F.col(if_hi))

    oriented = written(with_both.select(
        pick("lo", "hi").alias("a"), pick("hi", "lo").alias("b"),
        pick("w_lh", "w_hl").alias("w_ab"), pick("w_hl", "w_lh").alias("w_ba"),
        pick("deg_lo", "deg_hi").alias("deg_a"), pick("deg_hi", "deg_lo").alias("deg_b"),
        pick("wl_lo", "wl_hi").alias("wl_a"), pick("wl_hi", "wl_lo").alias("wl_b")), "oriented")

    replicate = strategy == "broadcast" and oriented.count() <= max_broadcast_rows
    closed = close_wedges(oriented, oriented, hot_rows, replicate)

    both = F.inline(F.array(
        F.struct(F.col("a").alias("v1"), F.col("x").alias("v2"), F.col("y").alias("v3"),
                 F.col("w_ax").alias("w12"), F.col("w_xy").alias("w23"), F.col("w_ya").alias("w31")),
        F.struct(F.col("a").alias("v1"), F.col("y").alias("v2"), F.col("x").alias("v3"),
                 F.col("w_ay").alias("w12"), F.col("w_yx").alias("w23"), F.col("w_xa").alias("w31"))))
    in_line = close_wedges(oriented, oriented, hot_rows, replicate, in_line=True)
    cycles = in_line.select(both).where(
        (F.col("w12") > 0) & (F.col("w23") > 0) & (F.col("w31") > 0))
    return TriangleParts(oriented=oriented, loops=loops, cycles=cycles, closed=closed)


def close_wedges(anchors: DataFrame, oriented: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS,
                 replicate: bool = False, in_line: bool = False) -> DataFrame:
    """Closed wedges ``a -> {x, y}`` with the direction counts of their three pairs.

    ``anchors`` are oriented pairs ``a -> x`` (all of them, or a sample) and
    ``oriented`` the full oriented table.  Each anchor is paired with every
    later-ordered neighbour ``y`` of ``a`` (the wedge join, bounded by the
    degree order) and kept when the pair ``{x, y}`` exists (the closing join).
    With ``replicate`` both joins broadcast their right side.  With ``in_line``
    only wedges are closed that lead through ``a`` from one end to the other;
    no other can be part of a directed 3-cycle.

    Two hubs can share a great many neighbours, so one pair may close a large
    share of all wedges.  It can't close more than the smaller of its two
    degrees; that many wedges are dealt to pieces of ``hot_rows`` by a hash of
    ``a``, and the pair is repeated for each piece.
    """
    def pieces(one: str, two: str):
        return F.ceil(F.least(one, two) / F.lit(hot_rows)).cast("int")

    # both sides rename the same columns in the same order, so Spark shuffles the pairs once for both
    first = anchors.select(F.col("a").alias("a1"), F.col("b").alias("x"), F.col("w_ab").alias("w_ax"),
                           F.col("w_ba").alias("w_xa"), F.col("deg_b").alias("deg_x"))
    second = oriented.select(F.col("a").alias("a2"), F.col("b").alias("y"),
                             F.col("w_ab").alias("w_ay"), F.col("w_ba").alias("w_ya"),
                             F.col("deg_b").alias("deg_y"))
    closing = oriented.select(F.col("a").alias("cx"), F.col("b").alias("cy"),
                              F.col("w_ab").alias("w_xy"), F.col("w_ba").alias("w_yx"), "deg_a", "deg_b")
    x_before_y = (F.col("deg_x") < F.col("deg_y")) | (
        (F.col("deg_x") == F.col("deg_y")) & (F.col("x") < F.col("y")))
    on_wedge = (F.col("a1") == F.col("a2")) & x_before_y
    if in_line:
        on_wedge &= ((F.col("w_ax") > 0) & (F.col("w_ya") > 0)) | ((F.col("w_ay") > 0) & (F.col("w_xa") > 0))
    on = (F.col("x") == F.col("cx")) & (F.col("y") == F.col("cy"))
    if replicate:
        wedges = first.join(F.broadcast(second), on_wedge).withColumnRenamed("a1", "a")
        return wedges.join(F.broadcast(closing.drop("deg_a", "deg_b")), on)
    wedges = first.join(second, on_wedge).withColumnRenamed("a1", "a").withColumn(
        "piece", F.pmod(F.xxhash64("a"), pieces("deg_x", "deg_y")).cast("int"))
    closing = closing.withColumn("c_piece", F.explode(F.sequence(F.lit(0), pieces("deg_a", "deg_b") - 1)))
    return wedges.join(closing, on & (F.col("piece") == F.col("c_piece")))


def _totals(parts: TriangleParts) -> DataFrame:
    """One row ``(t_walk, t_support, t_clean, s2, s_mutual_support, s1, s_loop_support)``.

    Cycle rows, mutual-pair rows and self-loop rows are projected onto the
    same seven columns (zero where a row does not contribute), unioned and
    summed in a single global aggregate.
    """
    names = ["t_walk", "t_support", "t_clean", "s2", "s_mutual_support", "s1", "s_loop_support"]
    zero = F.lit(0).cast("bigint")

    def row(**values):
        return [values.get(n, zero).cast("bigint").alias(n) for n in names]

    cyc = parts.cycles.select(*row(
        t_walk=F.col("w12") * F.col("w23") * F.col("w31"),
        t_support=F.col("w12") + F.col("w23") + F.col("w31"),
        t_clean=F.lit(1)))
    loops_flag = (F.col("wl_a") > 0).cast("bigint") + (F.col("wl_b") > 0).cast("bigint")
    mutual = parts.oriented.where((F.col("w_ab") > 0) & (F.col("w_ba") > 0)).select(*row(
        s2=F.col("w_ab") * F.col("w_ba") * (F.col("wl_a") + F.col("wl_b")),
        s_mutual_support=(F.col("w_ab") + F.col("w_ba")) * loops_flag + F.col("wl_a") + F.col("wl_b")))
    loops = parts.loops.select(*row(s1=F.col("wl") * F.col("wl") * F.col("wl"), s_loop_support=F.col("wl")))
    parts_union = cyc.unionByName(mutual).unionByName(loops)
    return parts_union.agg(*[F.coalesce(F.sum(n), zero).cast("bigint").alias(n) for n in names])


def triangle_count(edges: DataFrame, semantics: str = "walks", strategy: str = "shuffle",
                   hot_rows: int = DEFAULT_HOT_ROWS, max_id: int | None = None) -> DataFrame:
    """One row ``(triangles BIGINT)`` under the chosen semantics.

    * ``walks``: closed three-walks ``a->b->c->a`` counted with the
      multiplicity of all three edges, divided by three (integer division).
    * ``no_round_trip``: the same, leaving out walks with ``a = c``.
    * ``set_lookup``: for each edge row ``x->y`` the number of distinct ``z``
      with ``z->x`` and ``y->z``, summed and divided by three.
    * ``clean``: directed 3-cycles on three distinct accounts after removing
      repeated edges and self-loops, each cycle once.

    ``strategy`` is ``"shuffle"`` or ``"broadcast"`` (see :func:`triangle_parts`);
    both give the same number.  ``max_id`` first keeps only edges whose both
    ends are below it.
    """
    if max_id is not None:
        edges = edges.where((F.col("src") < F.lit(max_id)) & (F.col("dst") < F.lit(max_id)))
    parts = triangle_parts(edges, strategy=strategy, hot_rows=hot_rows)
    t = _totals(parts)
    if semantics == "walks":
        value = "(3 * t_walk + 3 * s2 + s1)"
    elif semantics == "no_round_trip":
        value = "(3 * t_walk + 2 * s2)"
    elif semantics == "set_lookup":
        value = "(t_support + s_mutual_support + s_loop_support)"
    elif semantics == "clean":
        return t.select(F.col("t_clean").alias("triangles"))
    else:
        raise ValueError(f"unknown triangle semantics: {semantics}")
    return t.select(F.expr(f"{value} div 3").cast("bigint").alias("triangles"))


def triangles_per_account(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(id, triangles)``: directed 3-cycles on distinct accounts through each account.

    Repeated edges and self-loops play no part; accounts on no cycle are absent.
    """
    cycles = triangle_parts(edges, hot_rows=hot_rows).cycles
    members = cycles.select(F.explode(F.array("v1", "v2", "v3")).alias("id"))
    return members.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))


def close_paths(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every closed three-walk ``(a, b, c)``: edge rows ``a->b``, ``b->c``, ``c->a``.

    Once per rotation and per combination of repeated rows; walks through a
    self-loop and a mutual pair, and a self-loop taken three times, included.
    The row count equals the ``W`` of ``triangle_count(semantics="walks")``.
    """
    parts = triangle_parts(edges, hot_rows=hot_rows)
    c = parts.cycles
    prod = F.col("w12") * F.col("w23") * F.col("w31")
    rotations = c.select(F.inline(F.array(
        F.struct(F.col("v1").alias("a"), F.col("v2").alias("b"), F.col("v3").alias("c"), prod.alias("m")),
        F.struct(F.col("v2").alias("a"), F.col("v3").alias("b"), F.col("v1").alias("c"), prod.alias("m")),
        F.struct(F.col("v3").alias("a"), F.col("v1").alias("b"), F.col("v2").alias("c"), prod.alias("m")))))

    o = parts.oriented.where((F.col("w_ab") > 0) & (F.col("w_ba") > 0))
    mutual = F.col("w_ab") * F.col("w_ba")

    def loop_walks(x: str, y: str, wl: str):
        m = (mutual * F.col(wl)).alias("m")
        return [F.struct(F.col(x).alias("a"), F.col(x).alias("b"), F.col(y).alias("c"), m),
                F.struct(F.col(x).alias("a"), F.col(y).alias("b"), F.col(x).alias("c"), m),
                F.struct(F.col(y).alias("a"), F.col(x).alias("b"), F.col(x).alias("c"), m)]

    degenerate = o.select(F.inline(F.array(*loop_walks("a", "b", "wl_a"), *loop_walks("b", "a", "wl_b"))))
    triple = parts.loops.select(F.col("id").alias("a"), F.col("id").alias("b"), F.col("id").alias("c"),
                                (F.col("wl") * F.col("wl") * F.col("wl")).alias("m"))
    walks = rotations.unionByName(degenerate).unionByName(triple).where(F.col("m") > 0)
    return expand_multiplicity(walks, "m")


def _cycle_edges(cycles: DataFrame) -> DataFrame:
    """``(src, dst, other)`` per directed edge of each cycle, ``other`` being the
    product of the row counts of the cycle's two other edges."""
    return cycles.select(F.inline(F.array(
        F.struct(F.col("v1").alias("src"), F.col("v2").alias("dst"),
                 (F.col("w23") * F.col("w31")).alias("other")),
        F.struct(F.col("v2").alias("src"), F.col("v3").alias("dst"),
                 (F.col("w31") * F.col("w12")).alias("other")),
        F.struct(F.col("v3").alias("src"), F.col("v1").alias("dst"),
                 (F.col("w12") * F.col("w23")).alias("other")))))


def directed_pairs(oriented: DataFrame) -> DataFrame:
    """Both directions of every oriented pair: ``(src, dst, w, w_rev, wl_src, wl_dst)``."""
    return oriented.select(F.inline(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("w_ab").alias("w"),
                 F.col("w_ba").alias("w_rev"), F.col("wl_a").alias("wl_src"), F.col("wl_b").alias("wl_dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), F.col("w_ba").alias("w"),
                 F.col("w_ab").alias("w_rev"), F.col("wl_b").alias("wl_src"), F.col("wl_a").alias("wl_dst"))))
    ).where(F.col("w") > 0)


def closing_edge_counts(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(src, dst, n_edges, n_paths)`` per edge that closes at least one path.

    ``n_edges`` is the number of rows of the edge, ``n_paths`` the number of
    ordered pairs of edge rows ``dst->b, b->src`` with ``dst <> src``.  The
    sum of ``n_edges * n_paths`` is ``C`` of the no-round-trip count.  Paths
    through a third vertex come from the cycle enumeration, paths through a
    self-loop at either end from the direction counts; no path is listed.
    """
    parts = triangle_parts(edges, hot_rows=hot_rows)
    via_cycles = _cycle_edges(parts.cycles).groupBy("src", "dst").agg(
        F.sum("other").alias("cyc"))
    pairs = directed_pairs(parts.oriented).select(
        "src", "dst", F.col("w").alias("n_edges"),
        (F.col("w_rev") * (F.col("wl_src") + F.col("wl_dst"))).alias("deg_paths"))
    out = pairs.join(via_cycles, ["src", "dst"], "left").select(
        "src", "dst", "n_edges",
        (F.col("deg_paths") + F.coalesce(F.col("cyc"), F.lit(0))).cast("bigint").alias("n_paths"))
    return out.where(F.col("n_paths") > 0)


def edge_triangle_support(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(src, dst, support)`` for every edge row, repeats giving repeated rows.

    ``support`` is the number of distinct accounts ``z`` with edges ``z->src``
    and ``dst->z`` (``z`` may equal either end).  It is computed once per
    distinct pair and then repeated for the pair's rows.
    """
    parts = triangle_parts(edges, hot_rows=hot_rows)
    via_cycles = _cycle_edges(parts.cycles).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("cyc"))
    both_ways = (F.col("w_rev") > 0).cast("bigint")
    loop_ends = (F.col("wl_src") > 0).cast("bigint") + (F.col("wl_dst") > 0).cast("bigint")
    pairs = directed_pairs(parts.oriented).select(
        "src", "dst", "w", (both_ways * loop_ends).alias("base"))
    pair_support = pairs.join(via_cycles, ["src", "dst"], "left").select(
        "src", "dst", "w", (F.col("base") + F.coalesce(F.col("cyc"), F.lit(0))).alias("support"))

    o = parts.oriented.where((F.col("w_ab") > 0) & (F.col("w_ba") > 0))
    partners = (o.select(F.explode(F.array("a", "b")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("mutual")))
    loop_support = parts.loops.join(partners, "id", "left").select(
        F.col("id").alias("src"), F.col("id").alias("dst"), F.col("wl").alias("w"),
        (F.lit(1) + F.coalesce(F.col("mutual"), F.lit(0))).alias("support"))
    per_pair = pair_support.unionByName(loop_support).select(
        "src", "dst", F.col("support").cast("bigint").alias("support"), "w")
    return expand_multiplicity(per_pair, "w")


def approx_triangle_count(edges: DataFrame, sample_wedges: int = 2_000_000,
                          hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row ``(triangles DOUBLE)``: an estimate of the clean directed triangle count.

    The number of wedges of the degree-ordered graph is computed exactly from
    oriented degrees.  Oriented pairs are then kept as wedge anchors with
    probability ``p = min(1, sample_wedges / wedges)`` by a hash of the pair,
    only wedges on kept anchors are closed, and the cycle count is scaled by
    ``1 / p``.  The work of the two joins shrinks by ``p``; when the graph has
    fewer wedges than ``sample_wedges`` the estimate is exact.

    The single resulting number is returned as a one-row frame.
    """
    spark = edges.sparkSession
    o = triangle_parts(edges, hot_rows=hot_rows).oriented
    out_deg = o.groupBy("a").agg(F.count(F.lit(1)).alias("d"))
    wedges = out_deg.agg(F.coalesce(F.sum(F.col("d") * (F.col("d") - 1) / 2), F.lit(0.0))).first()[0]
    if not wedges:
        return spark.createDataFrame([(0.0,)], "triangles DOUBLE")
    buckets = 1 << 20
    kept = max(1, int(min(1.0, sample_wedges / float(wedges)) * buckets))
    anchors = o.where(F.pmod(F.xxhash64("a", "b"), F.lit(buckets)) < F.lit(kept))
    c1 = ((F.col("w_ax") > 0) & (F.col("w_xy") > 0) & (F.col("w_ya") > 0)).cast("bigint")
    c2 = ((F.col("w_ay") > 0) & (F.col("w_yx") > 0) & (F.col("w_xa") > 0)).cast("bigint")
    found = close_wedges(anchors, o, hot_rows).agg(F.coalesce(F.sum(c1 + c2), F.lit(0))).first()[0]
    return spark.createDataFrame([(float(found) * buckets / kept,)], "triangles DOUBLE")


def clustering_coefficients(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(id, neighbours, triangles, coefficient)`` for accounts with two or more neighbours.

    Direction, repeats and self-loops play no part.  ``triangles`` counts the
    pairs of neighbours that are linked themselves, ``coefficient`` is their
    share of all pairs of neighbours.
    """
    parts = triangle_parts(edges, hot_rows=hot_rows)
    # 1 for a neighbour, 0 for a triangle
    links = parts.oriented.select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).alias("link"))
    corners = parts.closed.select(F.explode(F.array("a", "x", "y")).alias("id"), F.lit(0).alias("link"))
    n = F.col("neighbours")
    return (links.unionByName(corners).groupBy("id")
                 .agg(F.sum("link").alias("neighbours"), F.sum(1 - F.col("link")).alias("triangles"))
                 .where(n >= 2)
                 .select("id", "neighbours", "triangles",
                         (F.col("triangles") / (n * (n - 1) / 2)).alias("coefficient")))


def capped_walk_counts(edges: DataFrame, caps: list[int], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(max_id, triangles, triangles_uncapped)``: the walks count below each id cap and over all edges.

    A walk lies below a cap when its largest id does, so one enumeration of
    the whole graph serves all caps.
    """
    parts = triangle_parts(edges, hot_rows=hot_rows)
    cycles = parts.cycles.select(F.greatest("v1", "v2", "v3").alias("top"),
                                 (3 * F.col("w12") * F.col("w23") * F.col("w31")).alias("walks"))
    mutual = parts.oriented.select(F.greatest("a", "b").alias("top"), (
        3 * F.col("w_ab") * F.col("w_ba") * (F.col("wl_a") + F.col("wl_b"))).alias("walks"))
    loops = parts.loops.select(F.col("id").alias("top"), (F.col("wl") * F.col("wl") * F.col("wl")).alias("walks"))
    total = F.coalesce(F.sum("walks"), F.lit(0))
    below = [F.coalesce(F.sum(F.when(F.col("top") < cap, F.col("walks"))), F.lit(0)) for cap in caps]
    sums = cycles.union(mutual).union(loops).agg(
        total.alias("all"), F.array(*[F.struct(F.lit(cap).cast("bigint").alias("max_id"), n.alias("walks"))
                                      for cap, n in zip(caps, below)]).alias("capped"))
    return sums.select("all", F.inline("capped")).select(
        "max_id", F.expr("walks div 3").alias("triangles"), F.expr("`all` div 3").alias("triangles_uncapped"))
