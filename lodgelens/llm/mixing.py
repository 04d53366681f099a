"""Mixing overlapping sources to target weights by min-cost flow.

Documents are summed by the set of sources they belong to.  Each set offers
its tokens once for free and again at a rising price; the cheapest flow that
fills the sources' quotas says how often each set is taken.  Whole documents
are then drawn in a seeded order until the flow is met.

A short plan per set of sources says where in that order the drawing stops, so
each document finds out by itself how often it is taken, and no text is
shuffled.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.llm.tables import stored

MOST_COPIES = 2
#: Most combinations of sources; their table passes through the driver.
MOST_GROUPS = 1000
#: Parts of a group's seeded order whose sizes are summed first, as a power of two.
STRETCH_BITS = 12
#: Documents on either side of the place where drawing stops that may be taken or left one by one.
NEARBY = 200


def quotas(sizes: list[int], weights: list[float], total: float, most: float = MOST_COPIES) -> list[float]:
    """Share ``total`` by weight; what a source cannot fill, ``most`` times its size, goes to the others by weight."""
    share, open_ends = [0.0] * len(sizes), set(range(len(sizes)))
    while open_ends:
        left = total - sum(share[i] for i in range(len(sizes)) if i not in open_ends)
        per_weight = left / sum(weights[i] for i in open_ends)
        full = {i for i in open_ends if weights[i] * per_weight > most * sizes[i]}
        for i in full or open_ends:
            share[i] = most * sizes[i] if full else weights[i] * per_weight
        open_ends -= full or open_ends
    return share


def cheapest_flow(supply: list[int], members: list[list[int]], wanted: list[int], copies: int = MOST_COPIES) -> list[int]:
    """Tokens to take from each group so that the sources' wishes are met at the least cost.

    Group ``g`` offers ``supply[g]`` tokens per copy to the sources
    ``members[g]``; the k-th copy costs k - 1 a token.  Flow is added along one
    cheapest path after another, which may reroute what flows already.
    """
    start, end = 0, 1 + len(supply) + len(wanted)
    edges, out = [], [[] for _ in range(end + 1)]  # to, room, cost; an edge and its reverse are neighbours

    def connect(a: int, b: int, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(edges))
            edges.append([y, r, c])

    for g, tokens in enumerate(supply):
        for k in range(copies):
            connect(start, 1 + g, tokens, k)
        for s in members[g]:
            connect(1 + g, 1 + len(supply) + s, copies * tokens, 0)
    for s, tokens in enumerate(wanted):
        connect(1 + len(supply) + s, end, tokens, 0)
    while True:
        cost, via, queue = {start: 0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                y, room, price = edges[e]
                if room and cost[x] + price < cost.get(y, float("inf")):
                    cost[y], via[y] = cost[x] + price, e
                    queue.append(y)
        if end not in cost:
            break
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = edges[via[x] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    return [sum(edges[e ^ 1][1] for e in out[start] if edges[e][0] == 1 + g) for g in range(len(supply))]


def best_choice(sizes: np.ndarray, wanted: int, whole: int = 0, slack: int = 0) -> np.ndarray:
    """Extra copies of each document so that their sizes add up to ``wanted`` as nearly as can be found.

    Documents are taken in order while they fit.  Then single copies are added,
    left out or exchanged as long as that closes the gap further.  Only where
    more than ``slack`` stays open, one of the ``whole`` copies that each
    document has already may go, or a further one come, in favour of another.
    """
    copies, left = np.zeros(len(sizes), int), wanted
    for i, size in enumerate(sizes):
        if size <= left:
            copies[i], left = 1, left - size
    for fewest, most, open_gap in ((0, 1, 0), (-whole, MOST_COPIES - whole, slack)):
        while abs(left) > open_gap:
            # Place 0 stands for no document on either side.
            out, into = (np.append(-1, np.flatnonzero(can)) for can in (copies > fewest, copies < most))
            less, more = (np.append(0, sizes[places[1:]]) for places in (out, into))
            after = np.abs(left + less[:, None] - more[None, :])
            i, j = np.unravel_index(after.argmin(), after.shape)
            if after[i, j] >= abs(left):
                break
            left += int(less[i] - more[j])
            if i:
                copies[out[i]] -= 1
            if j:
                copies[into[j]] += 1
    return copies


def _stops(sized: DataFrame, stretches: DataFrame, rests: DataFrame) -> dict[int, tuple[int, dict[int, int]]]:
    """Per group, where drawing stops in the seeded order, and the extra copies of single documents from there on.

    ``rests`` has the tokens to draw besides the ``whole`` copies.  Only documents around the stop are
    sorted, and ``NEARBY`` on either side of it are looked at one by one.
    """
    before = Window.partitionBy("group").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.join(F.broadcast(rests), "group").withColumns({
        "start": F.coalesce(F.sum("tokens").over(before), F.lit(0)), "rank": F.coalesce(F.sum("n").over(before), F.lit(0))})
    stop = F.max(F.when(F.col("start") <= F.col("rest"), F.col("rank"))).over(Window.partitionBy("group"))
    near = starts.withColumn("stop", stop).filter((F.col("rank") + F.col("n") > F.col("stop") - NEARBY) & (F.col("rank") < F.col("stop") + NEARBY))
    first = near.groupBy("group").agg(F.min("start").alias("start"), F.max("rest").alias("rest"), F.max("whole").alias("whole"), F.max("slack").alias("slack"))
    # At most 2 * NEARBY stretches a group.
    rows = sized.join(F.broadcast(near.select("group", "stretch")), ["group", "stretch"]).groupBy("group", "order").agg(F.sum("size").alias("size"))
    ordered, whole = Window.partitionBy("group").orderBy("order"), Window.partitionBy("group")
    ends = rows.join(F.broadcast(first), "group").withColumns({"end": F.col("start") + F.sum("size").over(ordered), "rank": F.row_number().over(ordered)})
    ends = ends.withColumn("stop", F.coalesce(F.max(F.when(F.col("end") <= F.col("rest"), F.col("rank"))).over(whole), F.lit(0)))
    pool = ends.filter(F.abs(F.col("rank") - F.col("stop")) <= NEARBY).orderBy("group", "order").toPandas()
    found = {}
    for group, docs in pool.groupby("group"):
        size = docs["size"].to_numpy()
        wanted = docs["rest"].iloc[0] - (docs["end"].iloc[0] - size[0])
        extra = best_choice(size, int(wanted), int(docs["whole"].iloc[0]), int(docs["slack"].iloc[0]))
        found[int(group)] = int(docs["order"].iloc[0]), {int(o): int(n) for o, n in zip(docs["order"], extra, strict=True) if n}
    return found


def mix_sources(docs: DataFrame, size: Column, sources: Column, key: tuple[str, ...] = ("doc_id", "text"),
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Plan the mix: ``(row, sources, size, copies)`` per document, and ``(source, source_size, target)``.

    ``row`` holds all columns of the document.  ``sources`` is an array of the
    sources that it belongs to, where NULL is a source too.  Sources in order
    of their code points, NULL last, take ``weights`` in turn and share
    ``share`` times all tokens.  The tables of sources and of their
    combinations, at most ``MOST_GROUPS``, pass through the driver; documents
    never do, but for the few where drawing stops.  Documents of size 0 or
    without any source are not taken.  Rows equal in the columns of ``key`` are
    taken alike.  An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1)
    rows = docs.select(F.struct("*").alias("row"), F.sort_array(F.array_distinct(sources)).alias("sources"),
                       size.cast("long").alias("size"), order.alias("order"))
    sums = [F.sum("size").alias("tokens"), F.count("*").alias("n")]
    stretch = F.shiftright("order", 63 - STRETCH_BITS).alias("stretch")
    small = stored(rows.select("sources", "size", "order", stretch), "sized")
    held = small.groupBy("sources").agg(F.sum("size").alias("tokens")).limit(MOST_GROUPS + 1).collect()
    if len(held) > MOST_GROUPS:
        raise ValueError(f"documents belong to more than {MOST_GROUPS} combinations of sources")
    groups = sorted(((r.sources or [], r.tokens or 0, r.sources) for r in held), key=lambda g: ([(s is None, s or "") for s in g[0]], g[2] is None))
    names = sorted({s for members, *_ in groups for s in members}, key=lambda s: (s is None, s or ""))
    sizes = [sum(tokens for members, tokens, _ in groups if s in members) for s in names]
    targets = quotas(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(tokens for _, tokens, _ in groups))
    place = {s: i for i, s in enumerate(names)}
    flow = cheapest_flow([tokens for _, tokens, _ in groups], [[place[s] for s in members] for members, *_ in groups], [round(t) for t in targets])

    whole = [f // tokens if tokens else 0 for f, (_, tokens, _) in zip(flow, groups, strict=True)]
    rests = [(g, f - w * groups[g][1], w, f // 200) for g, (f, w) in enumerate(zip(flow, whole, strict=True))]
    numbers = spark.createDataFrame([(g, own) for g, (*_, own) in enumerate(groups)], "group int, _sources array<string>")
    of_group = F.col("sources").eqNullSafe(F.col("_sources"))
    numbered = small.filter("size > 0").join(F.broadcast(numbers), of_group).select("group", "size", "order", "stretch")
    stretches = stored(numbered.groupBy("group", "stretch").agg(*sums), "stretches")
    stops = _stops(numbered, stretches, spark.createDataFrame([r for r in rests if r[1]], "group int, rest long, whole int, slack long"))
    plan = spark.createDataFrame(
        [(own, whole[g], *stops.get(g, (0, {}))) for g, (*_, own) in enumerate(groups)],
        "_sources array<string>, _whole int, _stop long, _nearby map<long,int>")
    extra = F.when(F.col("order") < F.col("_stop"), 1).otherwise(F.coalesce(F.try_element_at("_nearby", F.col("order")), F.lit(0)))
    copies = F.when(F.col("size") > 0, F.col("_whole") + extra).otherwise(0)
    mixed = rows.join(F.broadcast(plan), of_group).select("row", "sources", "size", copies.alias("copies"))
    return mixed, spark.createDataFrame(list(zip(names, sizes, map(float, targets), strict=True)), "source string, source_size long, target double")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix with all their columns, each as often as the mix takes it."""
    return mixed.filter("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
