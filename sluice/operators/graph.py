"""Undirected graphs stored as edge lists.

An edge list may hold each edge once (non-redundant form), once in each
direction (redundant form), or anything in between, with repeats,
self-loops and NULL endpoints.  Every operator takes ``by``: grouping
columns that separate independent graphs in one table (for example one
graph per file); with ``by=[]`` the whole table is one graph.  Vertex ids
may be numbers or text and compare by the column's own ordering.

Hubs: a vertex may carry a large share of the edges.  Checks and degrees
are aggregates combined on each task; triangle listing orients every edge
from the lower to the higher (degree, id) vertex, so a hub has few
out-neighbours and the wedges it starts stay bounded by O(m^1.5) in total
(Suri and Vassilvitskii, WWW 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.joins import join_counted
from sluice.operators.numeric import in_blocks
from sluice.session import checkpointed, written


# A hub's neighbours are paired in parts of about this size.
PART_NEIGHBOURS = 1 << 14
# The same where all pairs are returned, and about how many of them a task returns.
PAIRED_NEIGHBOURS = 1 << 11
TASK_PAIRS = 1 << 25
MAX_TASKS = 20_000
# The same where a task only counts them.
COUNTED_PAIRS = 1 << 22


def _by(by: list[str] | None) -> list[str]:
    return list(by or [])


def check_edge_list(graph_rows: DataFrame, by: list[str] | None = None,
                    nodes: str = "nodes") -> DataFrame:
    """Tell an edge list from an adjacency list: ``ok`` when every row holds
    exactly two ids.  Counts rows and rows of another length."""
    by = _by(by)
    out = graph_rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count_if(F.size(nodes) != 2).alias("n_bad"))
    if not by:
        out = out.select(F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                         F.coalesce("n_bad", F.lit(0)).alias("n_bad"))
    return out.withColumn("ok", F.col("n_bad") == 0)


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def canonical_edges(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Non-redundant form: each unordered pair once, smaller id first.
    Self-loops stay, once."""
    by = _by(by)
    e = drop_null_endpoints(edges)
    return e.select(*by, F.least("src", "dst").alias("src"),
                    F.greatest("src", "dst").alias("dst")).distinct()


def symmetric_edges(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Redundant form: each edge once in each direction; a self-loop once."""
    by = _by(by)
    e = drop_null_endpoints(edges)
    both = F.array(F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                   F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return e.select(*by, F.inline(both)).distinct()


def simple_adjacency(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Redundant form without self-loops: (src, dst) for every ordered pair of
    adjacent distinct vertices."""
    return symmetric_edges(edges, by).where(F.col("src") != F.col("dst"))


def _pair_stats(edges: DataFrame, by: list[str]) -> DataFrame:
    """Per unordered pair: rows, rows with src < dst, rows with src > dst."""
    e = drop_null_endpoints(edges)
    return (e.groupBy(*by, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("src") < F.col("dst")).alias("n_fwd"),
                 F.count_if(F.col("src") > F.col("dst")).alias("n_bwd")))


def _verdict(stats: DataFrame, by: list[str], measures: list[Column],
             names: tuple[str, str]) -> DataFrame:
    """Aggregate per-pair statistics to one verdict row per graph (one row in
    total when ``by`` is empty, also for empty input)."""
    first, second = names
    agg = stats.groupBy(*by).agg(*measures)
    if not by:
        agg = agg.select(F.coalesce(F.col(first), F.lit(0)).cast("bigint").alias(first),
                         F.coalesce(F.col(second), F.lit(0)).cast("bigint").alias(second))
    return agg


def check_symmetric(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n_edges rows; n_mirrored distinct ordered pairs whose reverse occurs
    (a self-loop is its own reverse); ok when they are equal, so any
    repeated row fails."""
    by = _by(by)
    stats = _pair_stats(edges, by)
    loop = F.col("a") == F.col("b")
    mirrored = (F.when(loop, F.lit(1))
                .when((F.col("n_fwd") > 0) & (F.col("n_bwd") > 0), F.lit(2)).otherwise(F.lit(0)))
    out = _verdict(stats, by, [F.sum("n").alias("n_edges"), F.sum(mirrored).alias("n_mirrored")],
                   ("n_edges", "n_mirrored"))
    return out.withColumn("ok", F.col("n_edges") == F.col("n_mirrored"))


def check_non_redundant(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """True when every unordered pair occurs exactly once."""
    by = _by(by)
    stats = _pair_stats(edges, by)
    out = _verdict(stats, by, [F.count(F.lit(1)).alias("n_pairs"),
                               F.count_if(F.col("n") != 1).alias("n_bad")],
                   ("n_pairs", "n_bad"))
    return out.withColumn("ok", F.col("n_bad") == 0)


def check_redundant(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """True when every pair occurs exactly once in each direction; a
    self-loop always fails."""
    by = _by(by)
    stats = _pair_stats(edges, by)
    good = (F.col("n") == 2) & (F.col("n_fwd") == 1) & (F.col("n_bwd") == 1)
    out = _verdict(stats, by, [F.count(F.lit(1)).alias("n_pairs"),
                               F.count_if(~good).alias("n_bad")],
                   ("n_pairs", "n_bad"))
    return out.withColumn("ok", F.col("n_bad") == 0)


def vertex_degrees(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct other vertices linked to each vertex; a vertex seen only in
    a self-loop has degree 0."""
    by = _by(by)
    return (symmetric_edges(edges, by).groupBy(*by, F.col("src").alias("vertex"))
            .agg(F.count_if(F.col("src") != F.col("dst")).alias("degree")))


def degree_histogram(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Number of vertices of each degree (self-loop-only vertices have 0)."""
    by = _by(by)
    return (vertex_degrees(edges, by).groupBy(*by, "degree")
            .agg(F.count(F.lit(1)).alias("n_vertices")))


def neighbour_pairs(adj: DataFrame, by: list[str] | None = None, part: int = PAIRED_NEIGHBOURS) -> DataFrame:
    """Every ordered pair (a, b) of distinct neighbours of each vertex
    ``mid``, from a stored adjacency (src, dst).

    The neighbours of a hub are cut into parts of about ``part``, and every
    two parts meet under a join key of their own.  So no key has more than
    about ``part`` squared pairs, and a hub is spread over many tasks.  The
    copies this takes are few beside the pairs returned (two in ``part``).
    The tasks are counted by the pairs: the neighbours to be paired take so
    little room that Spark would leave them all to a few tasks."""
    by = _by(by)
    deg = adj.groupBy(*by, "src").agg(F.count(F.lit(1)).alias("deg"))
    ends = join_counted(adj, deg, [*by, "src"], "deg").withColumn("parts", F.ceil(F.col("deg") / part).cast("int"))
    own = F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = ends.select(*by, F.col("src").alias("mid"), F.col("dst").alias("a"), own.alias("part_a"), every.alias("part_b"))
    right = ends.select(*by, F.col("src").alias("mid"), F.col("dst").alias("b"), own.alias("part_b"), every.alias("part_a"))
    pairs = deg.select(F.sum(F.col("deg").cast("double") ** 2)).first()[0] or 0
    tasks = min(int(pairs / TASK_PAIRS) + int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_TASKS)
    cell = [*by, "mid", "part_a", "part_b"]
    return (left.repartition(tasks, *cell).join(right.repartition(tasks, *cell), cell).where(F.col("a") != F.col("b"))
            .select(*by, "mid", "a", "b"))


def two_paths(edges: DataFrame, by: list[str] | None = None, part: int = PAIRED_NEIGHBOURS) -> DataFrame:
    """Every path a-mid-b with a != b, both orders.  The output has
    sum d(d-1) rows by definition."""
    return neighbour_pairs(checkpointed(simple_adjacency(edges, by)), by, part)


def oriented_edges(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each undirected non-loop edge once, directed from the endpoint with the
    lower (degree, id) to the higher: columns ``u``, ``v``.

    Degrees are attached with one join keyed by vertex, in which hubs are
    joined apart from the rest; both endpoint degrees then meet by grouping
    the two directions of each pair, not by a second join."""
    by = _by(by)
    adj = simple_adjacency(edges, by)
    deg = adj.groupBy(*by, "src").agg(F.count(F.lit(1)).alias("deg"))
    with_deg = join_counted(adj, deg, [*by, "src"], "deg")
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    pairs = (with_deg.groupBy(*by, a.alias("a"), b.alias("b"))
             .agg(F.max(F.when(F.col("src") == a, F.col("deg"))).alias("deg_a"),
                  F.max(F.when(F.col("src") == b, F.col("deg"))).alias("deg_b")))
    a_first = F.struct(F.col("deg_a"), F.col("a")) < F.struct(F.col("deg_b"), F.col("b"))
    return pairs.select(*by,
                        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
                        F.when(a_first, F.col("deg_b")).otherwise(F.col("deg_a")).alias("deg_v"))


def _wedge_sides(oriented: DataFrame, by: list[str], part: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Two copies of the oriented edges, u->v and u->w, and the columns on
    which they meet.  A vertex with more than ``part`` outgoing edges is cut
    into parts, and every two parts meet under a key of their own."""
    hubs = (oriented.groupBy(*by, "u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part)
            .select(*by, "u", F.ceil(F.col("n") / part).cast("int").alias("parts")))
    ends = oriented.join(hubs, [*by, "u"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("v"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = ends.select(*by, "u", "v", F.col("deg_v").alias("rank_v"), own.alias("part_v"), every.alias("part_w"))
    right = ends.select(*by, "u", F.col("v").alias("w"), F.col("deg_v").alias("rank_w"), own.alias("part_w"),
                        every.alias("part_v"))
    return left, right, [*by, "u", "part_v", "part_w"]


def triangles(edges: DataFrame, by: list[str] | None = None, materialize: bool = True,
              part: int = PART_NEIGHBOURS) -> DataFrame:
    """Every triangle once, as ids ``a < b < c``.

    Wedges u->v, u->w with (deg, id) of v below w are closed by an equi-join
    with the oriented edge v->w; each triangle is found exactly once, at its
    lowest-ranked vertex.  No task gets all wedges of a vertex with many
    outgoing edges.  The oriented edge list feeds several joins; with
    ``materialize`` it is computed once and checkpointed to the session's
    shared checkpoint folder instead of being recomputed for each."""
    by = _by(by)
    o = oriented_edges(edges, by)
    if materialize:
        o = checkpointed(o)
    left, right, meet = _wedge_sides(o, by, part)
    wedges = (left.join(right, meet)
              .where(F.struct("rank_v", "v") < F.struct("rank_w", "w")))
    closing = o.select(*by, F.col("u").alias("v"), F.col("v").alias("w"))
    tri = wedges.join(closing, [*by, "v", "w"], "left_semi")
    ids = F.array_sort(F.array("u", "v", "w"))
    return tri.select(*by, ids[0].alias("a"), ids[1].alias("b"), ids[2].alias("c"))


def triangle_count(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Number of triangles; one row (0 for an empty graph) when ``by`` is empty."""
    by = _by(by)
    counted = triangles(edges, by).groupBy(*by).agg(F.count(F.lit(1)).alias("n_triangles"))
    if not by:
        counted = counted.select(F.coalesce(F.col("n_triangles"), F.lit(0)).cast("bigint")
                                 .alias("n_triangles"))
    return counted


def local_clustering_coefficient(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per vertex with degree >= 2: degree, triangles through it, and the
    share of its neighbour pairs that are adjacent."""
    by = _by(by)
    deg = (simple_adjacency(edges, by).groupBy(*by, F.col("src").alias("vertex"))
           .agg(F.count(F.lit(1)).alias("degree")).where(F.col("degree") >= 2))
    tri = triangles(edges, by)
    per_vertex = (tri.select(*by, F.explode(F.array("a", "b", "c")).alias("vertex"))
                  .groupBy(*by, "vertex").agg(F.count(F.lit(1)).alias("n_triangles")))
    joined = deg.join(per_vertex, [*by, "vertex"], "left")
    t = F.coalesce(F.col("n_triangles"), F.lit(0)).cast("bigint")
    d = F.col("degree")
    return joined.select(*by, "vertex", "degree", t.alias("n_triangles"),
                         ((2 * t).cast("double") / (d * (d - 1)).cast("double")).alias("coefficient"))


def _rank_within(df: DataFrame, key: list[str], order: str, block: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ... in ascending ``order``) within each ``key``
    group without sorting a whole group in one task: ranks are computed per
    block of ``order`` values and shifted by the sizes of earlier blocks."""
    df = in_blocks(df, key, order, block)
    local = Window.partitionBy(*key, "_blk").orderBy(order)
    df = df.withColumn("_local", F.row_number().over(local))
    sizes = df.groupBy(*key, "_blk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*key, "_blk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (df.join(offsets, [*key, "_blk"])
            .withColumn("rank", F.col("_off") + F.col("_local")).drop("_blk", "_local", "_off"))


def _suggested_by_light(adj: DataFrame, heavy: DataFrame, members: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """The best ``k`` or more candidates of every vertex among those with a
    common neighbour that is not heavy: ``vertex``, ``candidate``, ``n_common``
    (heavy ones included) and ``n_heavy`` of the vertex.

    Every light vertex sends its list of neighbours to each of them, so a
    pair is never a row of its own before it is counted, and all that concerns
    a vertex is moved once.  What heavy vertices receive is dealt over parts."""
    hubs = F.broadcast(heavy)
    shuffles = int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = adj.join(members.select(F.col("v").alias("w"), "cls"), "w", "left")
    lists = written(named.join(hubs.withColumnRenamed("h", "v"), "v", "left_anti").groupBy("v")
                    .agg(F.sort_array(F.collect_list(F.struct("w", "cls"))).alias("near"))
                    .select("v", F.col("near.w").alias("ids"), F.col("near.cls").alias("classes")), "neighbours")
    pairs = lists.select(F.sum(F.size("ids").cast("double") ** 2)).first()[0] or 0
    tasks = min(int(pairs / COUNTED_PAIRS) + shuffles, MAX_TASKS)

    none = F.lit(None).cast("bigint")
    sent = lists.select(F.inline(F.arrays_zip(F.col("ids").alias("a"), F.col("classes").alias("cls_a"))), "ids", "classes")
    sent = sent.toDF("a", "cls_a", "ids", "classes").withColumn("friends", F.lit(False))
    to_hubs = (sent.join(hubs.withColumnRenamed("h", "a"), "a")
               .select("a", "cls_a", F.inline(F.arrays_zip("ids", "classes")), "friends").toDF("a", "cls_a", "b", "cls_b", "friends")
               .unionByName(adj.join(hubs.withColumnRenamed("h", "v"), "v").select(
                   F.col("v").alias("a"), none.alias("cls_a"), F.col("w").alias("b"), none.alias("cls_b"), F.lit(True).alias("friends")))
               .select("a", "cls_a", F.array("b").alias("ids"), F.array("cls_b").alias("classes"), "friends",
                       F.pmod(F.xxhash64("b"), F.lit(shuffles)).alias("part")))
    to_others = (sent.join(hubs.withColumnRenamed("h", "a"), "a", "left_anti")
                 .unionByName(lists.select(F.col("v").alias("a"), none.alias("cls_a"), "ids", "classes", F.lit(True).alias("friends")))
                 .withColumn("part", F.lit(0).cast("bigint")))
    counted = (to_others.unionByName(to_hubs).repartition(tasks, "a", "part")
               .select("a", "part", "cls_a", "friends", F.inline(F.arrays_zip("ids", "classes")))
               .toDF("a", "part", "cls_a", "friends", "b", "cls_b").where("a <> b").groupBy("a", "part", "b")
               .agg(F.count(F.lit(1)).alias("c_light"), F.max("friends").alias("friends"),
                    F.max("cls_a").alias("cls_a"), F.max("cls_b").alias("cls_b")).where("not friends"))
    empty = F.array().cast("array<bigint>")
    sig_a, sig_b = F.coalesce("sig_a", empty), F.coalesce("sig_b", empty)
    listed = (counted.join(classes.select(F.col("cls").alias("cls_a"), F.col("sig").alias("sig_a")), "cls_a", "left")
              .join(classes.select(F.col("cls").alias("cls_b"), F.col("sig").alias("sig_b")), "cls_b", "left")
              .select(F.col("a").alias("vertex"), "part", F.col("b").alias("candidate"),
                      (F.col("c_light") + F.size(F.array_intersect(sig_a, sig_b))).alias("n_common"), F.size(sig_a).alias("n_heavy")))
    best = Window.partitionBy("vertex", "part").orderBy(F.col("n_common").desc(), "candidate")
    return listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank", "part")


def friend_recommendations(edges: DataFrame, k: int = 10, heavy_degree: int | None = None) -> DataFrame:
    """For every vertex, up to ``k`` non-adjacent vertices ranked by the
    number of common neighbours (then by id); numeric ids.

    Middle vertices of degree above ``heavy_degree`` (default about
    sqrt(2m)) are *heavy*; there are at most sqrt(2m) of them.  Pairs are
    enumerated only through light middles, so no hub's neighbour pairs are
    ever listed; each pair's count then gains the number of heavy neighbours
    the two share, from the classes of vertices with the same heavy
    neighbours.  A pair linked only through heavy middles can reach a vertex's
    top ``k`` only if fewer than ``k`` enumerated candidates already score
    above the number of its heavy neighbours; for those vertices the
    candidates are the smallest ids of each class, skipping friends.  An
    enumerated candidate among them counts for more than the others of its
    class, so it takes no place from them.  The result is exact."""
    adj = simple_adjacency(edges).select(F.col("src").alias("v"), F.col("dst").alias("w"))
    adj = checkpointed(adj)
    deg = adj.groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    two_m = deg.select(F.sum("d")).first()[0] or 0
    theta = heavy_degree if heavy_degree is not None else max(64, int(two_m ** 0.5) + 1)
    heavy = written(deg.where(F.col("d") > theta).select(F.col("v").alias("h")), "heavy")

    # Heavy neighbours of every vertex, as a sorted array (at most sqrt(2m) long).
    # A class is named by its smallest member.
    sig = written(adj.join(F.broadcast(heavy.withColumnRenamed("h", "w")), "w", "left_semi").groupBy("v")
                  .agg(F.sort_array(F.collect_list("w")).alias("sig")), "heavy-neighbours")
    classes = written(sig.groupBy("sig").agg(F.min("v").alias("cls"), F.count(F.lit(1)).alias("n")), "classes")
    named = join_counted(sig, classes, ["sig"], "n").select("v", "cls")
    listed = written(_suggested_by_light(adj, heavy, named, classes, k), "suggested")

    # Vertices whose top k may still take a candidate linked only by heavy middles.
    strong = (listed.where(F.col("n_common") > F.col("n_heavy")).groupBy("vertex")
              .agg(F.count(F.lit(1)).alias("n_strong")))
    needy = written(sig.select(F.col("v").alias("vertex"), "sig").join(strong, "vertex", "left")
                    .where(F.coalesce(F.col("n_strong"), F.lit(0)) < k).select("vertex", "sig"), "needy")

    # Classes: vertices grouped by their exact set of heavy neighbours.
    members = sig.select(F.col("sig").alias("cls"), F.col("v").alias("candidate"))
    ranked = _rank_within(members, ["cls"], "candidate")
    class_heavy = (members.select("cls").distinct()
                   .select("cls", F.explode("cls").alias("h")))
    per_class = (needy.select("vertex", F.explode("sig").alias("h")).join(class_heavy, "h")
                 .groupBy("vertex", "cls").agg(F.count(F.lit(1)).alias("n_common")))
    # Excluded for a vertex: itself and its friends.
    excluded = (needy.select("vertex", F.col("vertex").alias("candidate"))
                .union(adj.join(needy.select(F.col("vertex").alias("v")), "v", "left_semi")
                       .select(F.col("v").alias("vertex"), F.col("w").alias("candidate"))))
    skipped = (excluded.join(members, "candidate").groupBy("vertex", "cls")
               .agg(F.count(F.lit(1)).alias("n_skip")))
    wanted = (per_class.join(skipped, ["vertex", "cls"], "left")
              .select("vertex", "cls", "n_common",
                      F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce(F.col("n_skip"), F.lit(0))
                                           .cast("int"))).alias("rank")))
    heavy_only = (wanted.join(ranked, ["cls", "rank"])
                  .join(excluded, ["vertex", "candidate"], "left_anti")
                  .select("vertex", "candidate", "n_common"))

    cands = (listed.select("vertex", "candidate", "n_common").union(heavy_only).repartition("vertex")
             .groupBy("vertex", "candidate").agg(F.max("n_common").alias("n_common")))
    w = Window.partitionBy("vertex").orderBy(F.col("n_common").desc(), F.col("candidate").asc())
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("vertex", F.col("rank").cast("int"), "candidate",
                    F.col("n_common").cast("bigint")))
