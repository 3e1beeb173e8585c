"""Iterative graph algorithms: connected components, PageRank, core numbers,
shortest distances and communities.

All run a fixed DataFrame step in a loop on the driver, which only decides
whether to go on; the data stays distributed.  Every few rounds the working
table is checkpointed to the session's shared checkpoint folder, which cuts
the lineage (plans stay small) and lets a lost executor recompute from the
checkpoint rather than from the first round.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.graph import drop_null_endpoints, simple_adjacency
from sluice.operators.joins import HOT_KEYS, join_counted
from sluice.session import checkpointed, shuffles_removed, written


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's
    closed neighbourhood."""
    sym = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = sym.where(F.col("v") > F.col("u"))
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    return (join_counted(larger, m, ["u"], "n")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and all its smaller neighbours to the smallest of them."""
    hi_lo = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = hi_lo.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    moved = join_counted(hi_lo, m, ["u"], "n").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    out = moved.union(centre).where(F.col("u") != F.col("v"))
    return out.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex that is not the smallest of its
    component; ``edges`` has columns u and v without NULLs.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) turn every component into
    a star around its smallest vertex in O(log^2 n) rounds, with no vertex's
    neighbour list ever collected.  The loop stops when no vertex is both a
    leaf and a centre."""
    e = checkpointed(edges.where(F.col("u") != F.col("v"))
                     .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not e.select("u").join(e.select(F.col("v").alias("u")), "u", "left_semi").isEmpty() \
            or not e.groupBy("u").count().where("count > 1").isEmpty():
        e = checkpointed(_small_star(checkpointed(_large_star(e))))
    return e.select(F.col("u").alias("vertex"), F.col("v").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component."""
    clean = drop_null_endpoints(edges)
    vertices = (clean.select(F.col("src").alias("vertex"))
                .union(clean.select(F.col("dst").alias("vertex"))).distinct())
    labels = component_stars(clean.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    return (vertices.join(labels, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 3e-5,
             checkpoint_every: int = 5) -> DataFrame:
    """PageRank of an undirected graph (every edge walked both ways).

    With x the rank of a vertex over its number of links, the ranks solve a
    symmetric system, so conjugate gradients (Hestenes and Stiefel, 1952) find
    them in about half the rounds of repeated walking.  The start is in
    proportion to the links, which is already close.  It stops once a further
    walk would move no rank by more than ``tol`` relative to itself.  The
    adjacency is checkpointed once, and a round shuffles only what is sent to
    neighbours."""
    adj = simple_adjacency(edges).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    adj = checkpointed(adj)
    deg = adj.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    n, two_m = deg.select(F.count(F.lit(1)), F.sum("deg")).first()
    if not n:
        return deg.select(F.col("u").alias("vertex"), F.lit(0.0).alias("rank"))
    # Degrees do not change, so hubs are set apart once: their shares are
    # broadcast in every round, and no task reads all edges of a hub.
    hubs = F.broadcast(checkpointed(deg.orderBy(F.col("deg").desc(), "u").limit(HOT_KEYS).select("u")))
    of_hubs = checkpointed(adj.join(hubs, "u"))
    of_others = checkpointed(adj.join(hubs, "u", "left_anti").repartition("u"))

    def measured(state: DataFrame) -> tuple[float, float, float]:
        size = F.col("deg") * F.col("x")
        return state.select(F.sum(F.col("left") ** 2 / F.col("deg")), F.max(F.abs(F.col("left") / size)), F.sum(size)).first()

    # For every vertex, ranks times n: deg * x - damping * (sum of the neighbours' x) = 1 - damping.
    # ``left`` is what is missing to that, and x moves along ``way``.
    start = n / two_m
    state = checkpointed(deg.withColumn("left", (1.0 - damping) * (1.0 - F.col("deg") * start))
                         .select("u", "deg", F.lit(start).alias("x"), "left", (F.col("left") / F.col("deg")).alias("way")))
    energy, change, total = measured(state)
    previous = None
    for round_no in itertools.count(1):
        if change < tol:
            break
        share = state.select("u", F.col("way").alias("s"))
        sent = (of_hubs.join(F.broadcast(share.join(hubs, "u", "left_semi")), "u")
                .unionByName(of_others.join(share, "u")))
        incoming = sent.groupBy(F.col("v").alias("u")).agg(F.sum("s").alias("s"))
        new = state.join(incoming, "u").withColumn("pull", F.col("deg") * F.col("way") - damping * F.col("s")).drop("s")
        new = checkpointed(new) if round_no % checkpoint_every == 0 else new.persist()
        step = energy / new.select(F.sum(F.col("way") * F.col("pull"))).first()[0]
        moved = (new.withColumn("x", F.col("x") + step * F.col("way"))
                 .withColumn("left", F.col("left") - step * F.col("pull")).drop("pull"))
        before = energy
        energy, change, total = measured(moved)
        state = moved.withColumn("way", F.col("left") / F.col("deg") + energy / before * F.col("way"))
        if previous is not None:
            previous.unpersist()
        previous = new
    return state.select(F.col("u").alias("vertex"), (F.col("deg") * F.col("x") / total).alias("rank"))


class _Neighbours:
    """The links ``u``, ``v`` of a graph, laid out once for rounds in which
    every vertex u sends a row to all its neighbours v.

    Hubs are set apart: their rows are broadcast, so no task reads all links of
    a hub.  The links of the others lie sorted by sender and never move again,
    whatever the size of the graph; only the rows sent do.  Links to hubs are
    kept apart, since what a hub receives has to be combined before it meets."""

    def __init__(self, links: DataFrame):
        top = (links.groupBy("u").agg(F.count(F.lit(1)).alias("d")).orderBy(F.col("d").desc(), "u").limit(HOT_KEYS).select("u"))
        self.hubs = F.broadcast(checkpointed(top))
        marks = self.hubs.select(F.col("u").alias("v"), F.lit(True).alias("to_hub"))
        links = links.join(F.broadcast(marks), "v", "left")
        parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.links = {}
        for to_hubs, wanted in ((True, F.col("to_hub").isNotNull()), (False, F.col("to_hub").isNull())):
            some = links.where(wanted).drop("to_hub")
            of_hubs = checkpointed(some.join(self.hubs, "u"))
            of_others = checkpointed(some.join(self.hubs, "u", "left_anti").repartition(parts, "u").sortWithinPartitions("u"))
            self.links[to_hubs] = [None if table.isEmpty() else table for table in (of_hubs, of_others)]
        # Whether there are links to others, and to hubs.
        self.kinds = [to_hubs for to_hubs in (False, True) if self.links[to_hubs] != [None, None]]

    def sent(self, rows: DataFrame, to_hubs: bool) -> DataFrame:
        """The links to hubs or to others, each with the row of its sender in
        ``rows``.  Rows to others lie together by receiver."""
        of_hubs, of_others = self.links[to_hubs]
        sent = reduce(DataFrame.unionByName, [
            *([of_hubs.join(F.broadcast(rows.join(self.hubs, "u", "left_semi")), "u")] if of_hubs is not None else []),
            *([of_others.join(rows.hint("merge"), "u")] if of_others is not None else [])]).drop("u")
        return sent if to_hubs else sent.repartition("v")


def _without_trees(adj: DataFrame) -> DataFrame:
    """The edges (u, v) that are left once no vertex has a single neighbour.

    A whole chain of vertices with at most two neighbours goes in one round if
    one of its ends is loose, so the rounds grow with the logarithm of the
    number of loose ends and not with the length of the chains."""
    while True:
        thin = checkpointed(adj.groupBy("u").agg(F.count(F.lit(1)).alias("d")).where("d <= 2"))
        if thin.where("d = 1").isEmpty():
            return adj
        ends = thin.select(F.col("u").alias("v"))
        chains = component_stars(adj.where("u < v").join(thin, "u", "left_semi").join(ends, "v", "left_semi"))
        named = checkpointed(thin.join(chains, thin.u == chains.vertex, "left")
                             .select("u", "d", F.coalesce("component", "u").alias("chain")))
        gone = checkpointed(named.join(named.where("d = 1").select("chain"), "chain", "left_semi").select("u"))
        adj = checkpointed(adj.join(gone, "u", "left_anti")
                           .join(gone.select(F.col("u").alias("v")), "v", "left_anti").select("u", "v"))


def core_numbers(edges: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """Core number of every vertex: the largest k such that the vertex lies
    in a subgraph where every vertex has at least k neighbours (0 for a
    vertex seen only in self-loops).

    Trees and the branches that hang from the rest have core number 1 and are
    removed first.  Then every estimate starts at the degree and drops each round to the h-index
    of the neighbours' estimates (Montresor, De Pellegrini and Miorandi,
    "Distributed k-Core Decomposition", 2013) until nothing changes.  The
    h-index is computed from counts per (vertex, neighbour estimate), so a
    hub's neighbour list is never collected: it contributes one row per
    distinct estimate, at most about sqrt(2m)."""
    clean = drop_null_endpoints(edges)
    vertices = (clean.select(F.col("src").alias("v")).union(clean.select(F.col("dst").alias("v")))
                .distinct())
    adj = simple_adjacency(edges).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    adj = checkpointed(adj)
    linked = adj.select(F.col("u").alias("v"), F.lit(1).alias("least")).distinct()
    adj = _without_trees(adj)
    links = _Neighbours(adj)
    est = checkpointed(adj.groupBy("v").agg(F.count(F.lit(1)).alias("core")))
    by_value = Window.partitionBy("v").orderBy(F.col("e").desc())
    previous = None
    for round_no in itertools.count(1) if links.kinds else ():
        estimates = est.select(F.col("v").alias("u"), F.col("core").alias("e"))
        h = reduce(DataFrame.unionByName, [
            links.sent(estimates, to_hubs).groupBy("v", "e").agg(F.count(F.lit(1)).alias("c"))
            .withColumn("n_ge", F.sum("c").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("v").agg(F.max(F.least("e", "n_ge")).alias("h")) for to_hubs in links.kinds])
        new = (est.join(h.hint("merge"), "v").select("v", F.least("core", "h").alias("core"),
                                                     (F.col("h") < F.col("core")).alias("_moved")))
        new = checkpointed(new) if round_no % checkpoint_every == 0 else new.persist()
        moved = new.where("_moved").limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = new
        est = new.select("v", "core")
        if not moved:
            break
    return (vertices.join(est.hint("merge"), "v", "left").join(linked.hint("merge"), "v", "left")
            .select(F.col("v").alias("vertex"), F.coalesce("core", "least", F.lit(0)).cast("bigint").alias("core")))


def _kept(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, for tables that are joined with each other round
    after round: read from files, they have their real sizes again, where
    Spark's estimates for a checkpoint multiply with every join."""
    return written(df, "graph")


# Vertices with more neighbours are never taken out: each adds a link between every two of them.
MAX_THIN = 5


def _without_thin(links: DataFrame, start: int, max_thin: int, least_share: float) -> tuple[DataFrame, list[DataFrame]]:
    """Take vertices with few neighbours out of ``links(u, v, w)``, none of
    them next to each other, until a round takes out less than ``least_share``
    of the vertices.  Returns what is left and the links of those taken out,
    round by round.

    A link as long as the way through the vertex joins its neighbours, so all
    distances between remaining vertices stay the same."""
    taken = []
    while True:
        degrees = links.groupBy("u").agg(F.count("*").alias("d"))
        thin = _kept(degrees.where((F.col("d") <= max_thin) & (F.col("u") != start))
                            .select("u", F.xxhash64("u", F.lit(len(taken))).alias("turn")))
        n, n_thin = degrees.count(), thin.count()
        if n_thin < least_share * n or not n_thin:
            return links, taken
        own = links.join(thin, "u")
        beside = thin.select(F.col("u").alias("v"), F.col("turn").alias("other"))
        later = own.join(beside, "v").where(F.struct("other", "v") < F.struct("turn", "u")).select("u")
        out = _kept(own.join(later, "u", "left_anti").select("u", "v", "w"))
        taken.append(out)
        both_ways = out.select("u", "v").unionAll(out.select("v", "u"))
        through = (out.join(out.select("u", F.col("v").alias("x"), F.col("w").alias("w2")), "u").where("v <> x")
                   .select(F.col("v").alias("u"), F.col("x").alias("v"), (F.col("w") + F.col("w2")).alias("w")))
        links = _kept(links.join(both_ways, ["u", "v"], "left_anti").unionAll(through)
                             .groupBy("u", "v").agg(F.min("w").alias("w")))


def hops_from_largest(edges: DataFrame, max_thin: int = MAX_THIN, least_share: float = 0.02) -> DataFrame:
    """``hops``: the fewest links from the largest vertex id to every ``vertex``
    that it can reach.

    A plain search needs one round per link of the longest way.  Here chains,
    trees and other thin parts are first contracted, as in road routing
    (Geisberger et al., "Contraction Hierarchies", WEA 2008): each round
    removes a fixed share of them, so their length costs its logarithm only.
    The search then runs on what is left, from the vertices that became closer
    in the round before, and the removed vertices get their distances from
    their neighbours in reverse order."""
    links = _kept(simple_adjacency(edges).select(F.col("src").alias("u"), F.col("dst").alias("v"), F.lit(1).alias("w")))
    start = links.select(F.max("u")).first()[0]
    if start is None:
        return links.select(F.col("u").alias("vertex"), F.col("w").alias("hops"))
    links, taken = _without_thin(links, start, max_thin, least_share)
    found = _kept(links.sparkSession.range(1).select(F.lit(start).cast(links.schema["u"].dataType).alias("v"), F.lit(0).alias("hops")))
    closer = found
    while not closer.isEmpty():
        reached = (closer.withColumnRenamed("v", "u").join(links, "u").groupBy("v")
                   .agg(F.min(F.col("hops") + F.col("w")).alias("new")))
        merged = _kept(found.join(reached, "v", "full").select(
            "v", F.least("hops", "new").alias("hops"), (F.col("hops").isNull() | (F.col("new") < F.col("hops"))).alias("moved")))
        found, closer = merged.select("v", "hops"), merged.where("moved").select("v", "hops")
    for out in reversed(taken):
        settled = out.join(found, "v").groupBy("u").agg(F.min(F.col("hops") + F.col("w")).alias("hops"))
        found = _kept(found.unionAll(settled))
    return found.select(F.col("v").alias("vertex"), F.col("hops").cast("int").alias("hops"))


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """Modularity (Newman and Girvan, 2004) of a division: the share of links
    within groups, less the share expected if the same ends were joined at
    random.  ``links(u, v, w)`` lists each link both ways, ``groups(u, c)``."""
    ends = links.join(groups, "u").join(groups.select(F.col("u").alias("v"), F.col("c").alias("d")), "v")
    sums = ends.groupBy("c").agg(F.sum("w").alias("all"), F.coalesce(F.sum(F.when(F.col("c") == F.col("d"), F.col("w"))), F.lit(0)).alias("inside"))
    total, inside, squares = sums.select(F.sum("all"), F.sum("inside"), F.sum(F.col("all").cast("double") ** 2)).first()
    return inside / total - squares / total ** 2 if total else 0.0


def _offers(links: DataFrame, groups: DataFrame, total: float) -> DataFrame:
    """For every vertex ``u`` of ``groups(u, k, c)`` the neighbouring group
    ``next`` that raises modularity most, which may be its own; also the
    ``size`` of its group ``c`` and the weight ``inside`` of its links there.

    Every vertex tells its group to its neighbours and to itself, so that all a
    decision needs meets in one grouping.  No table is broadcast: each has a
    row for every vertex or group."""
    sizes = groups.groupBy("c").agg(F.sum("k").alias("size"))
    sized = groups.join(sizes.hint("merge"), "c")
    told = links.join(sized.select(F.col("u").alias("v"), "c", "size").hint("merge"), "v").select("u", "k", "c", "size", "w", F.lit(0).alias("own"))
    # Staying counts as well, also where no neighbour is left in the group.
    staying = sized.select("u", "k", "c", "size", F.lit(0).cast("bigint").alias("w"), F.lit(1).alias("own"))
    # A hub meets few groups, and its links are added up before they do.
    near = told.unionAll(staying).groupBy("u", "k", "c", "size").agg(F.sum("w").alias("w"), F.max("own").alias("own"))
    gain = F.col("w") - F.col("k") * (F.col("size") - F.col("k") * F.col("own")) / total
    own = F.col("own") == 1
    return (near.groupBy("u").agg(F.max(F.struct(gain.alias("gain"), (-F.col("c").cast("bigint")).alias("c"))).alias("best"), F.max("k").alias("k"),
                                  *(F.max(F.when(own, F.col(name))).alias(alias) for name, alias in (("c", "c"), ("size", "size"), ("w", "inside"))))
            .select("u", "k", "c", "size", "inside", (-F.col("best.c")).alias("next")))


def _moved_together(links: DataFrame, rounds: int) -> tuple[DataFrame, float]:
    """Groups of vertices, each starting alone and moving to the neighbouring
    group that raises modularity most.  A random half moves per round, so that
    neighbours do not keep swapping places.  Returns the best division seen."""
    degrees = _kept(links.groupBy("u").agg(F.sum("w").alias("k"), F.coalesce(F.sum(F.when(F.col("u") == F.col("v"), F.col("w"))), F.lit(0)).alias("loop")))
    total, loops = degrees.agg(F.sum("k"), F.sum("loop")).first()
    between = _kept(links.where("u <> v").join(degrees.select("u", "k").hint("merge"), "u"))
    groups = degrees.select("u", "k", F.col("u").alias("c"))
    best, best_q, since = None, None, 0
    for round_no in range(rounds + 1):
        with shuffles_removed(links.sparkSession):
            offers = _kept(_offers(between, groups, float(total)))
        # As in modularity(): a group's size squared is its size added up over the links of its vertices.
        inside, squares = offers.agg(F.sum("inside"), F.sum(F.col("k").cast("double") * F.col("size"))).first()
        q = (inside + loops) / total - squares / total ** 2
        if best is None or q > best_q + 1e-3:
            best, best_q, since = offers, q, 0
        else:
            since += 1
            if since == 2:
                break
        turn = F.xxhash64("u", F.lit(round_no)) % 2 == 0
        groups = offers.select("u", "k", F.when(turn, F.col("next")).otherwise(F.col("c")).alias("c"))
    return best.select("u", "c"), best_q


def communities(edges: DataFrame, rounds: int = 12) -> DataFrame:
    """Divide a graph into communities with many links inside and few between
    them: ``vertex`` and ``community``, the smallest vertex id in it.

    Modularity is raised by moving single vertices; then every community
    becomes one vertex and these are moved in turn, until nothing improves
    (Blondel et al., "Fast unfolding of communities in large networks", 2008).
    Links with a NULL end are left out; a vertex seen only in links to itself
    is a community of its own.  At most ``rounds`` rounds are spent on a level."""
    clean = drop_null_endpoints(edges)
    vertices = clean.select(F.col("src").alias("vertex")).union(clean.select("dst")).distinct()
    links = _kept(simple_adjacency(edges).select(F.col("src").alias("u"), F.col("dst").alias("v"), F.lit(1).cast("bigint").alias("w")))
    member, quality = _kept(vertices.select("vertex", F.col("vertex").alias("c"))), None
    while not links.isEmpty():
        groups, q = _moved_together(links, rounds)
        if quality is not None and q <= quality + 1e-4:
            break
        quality = q
        member = _kept(member.join(groups.select(F.col("u").alias("c"), F.col("c").alias("next")).hint("merge"), "c", "left")
                              .select("vertex", F.coalesce("next", "c").alias("c")))
        theirs = groups.select(F.col("u").alias("v"), F.col("c").alias("d"))
        links = _kept(links.join(groups.hint("merge"), "u").join(theirs.hint("merge"), "v").groupBy(F.col("c").alias("u"), F.col("d").alias("v"))
                             .agg(F.sum("w").alias("w")))
    names = member.groupBy("c").agg(F.min("vertex").alias("community"))
    return member.join(names.hint("merge"), "c").select("vertex", "community")
