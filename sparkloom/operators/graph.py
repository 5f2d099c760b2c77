"""Graph analytics over edge lists: citers within hops, adjacency, triplets,
triangles, directed 3-cycles, connected components and stationary rank.

Edges arrive as ``(src, dst)`` rows, possibly with NULL ends, repeats,
self-loops and reciprocal pairs; every operator states which of those it
keeps. All work is joins and aggregates on edge tables, and walks over the
edges around a part of the nodes.

Skew: citation graphs have hubs (a few nodes cited by a large share of
edges). Triangle and cycle listing therefore orient every edge from the
lower to the higher ``(degree, id)`` rank before the self-join, so a node
only pairs up its higher-ranked neighbours, of which there are at most
``sqrt(2m)``; the wedge count is O(m^1.5) however skewed the degrees are.
Iterative operators (components, rank) cut their lineage every round with a
reliable checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ..session import shuffle_partitions, work_dir


# Edge preparation -----------------------------------------------------------

def directed_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                   keep_self_loops: bool = False) -> DataFrame:
    """Distinct ``(src, dst)`` with both ends present."""
    out = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    if not keep_self_loops:
        out = out.where(F.col("src") != F.col("dst"))
    return out.distinct()


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The simple undirected graph: distinct ``(a, b)`` with ``a < b``."""
    e = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("x") != F.col("y")))
    return e.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def both_directions(und: DataFrame) -> DataFrame:
    """``(node, nbr)`` for each undirected edge, once in each direction."""
    return (und.select(F.col("a").alias("node"), F.col("b").alias("nbr"))
            .unionByName(und.select(F.col("b").alias("node"), F.col("a").alias("nbr"))))


def degrees(und: DataFrame) -> DataFrame:
    """``(node, degree)``: distinct neighbours of every node with at least one."""
    return both_directions(und).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


# Citers --------------------------------------------------------------------

def direct_citers(directed: DataFrame) -> DataFrame:
    """``(node, citer)`` for each distinct edge ``citer -> node``."""
    return directed.select(F.col("dst").alias("node"), F.col("src").alias("citer"))


def two_hop_citers(directed: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, citer)``: distinct nodes reaching ``node`` in one or two edges, itself excluded.

    With ``nodes`` (a column ``node`` of distinct values) only their citers are sought.
    """
    if nodes is None:
        return reach_within(directed, 2).select("node", "citer")
    near = direct_citers(directed).join(nodes, "node", "left_semi")
    far = near.join(direct_citers(directed).toDF("citer", "second"), "citer").select("node", F.col("second").alias("citer"))
    return near.unionByName(far).where(F.col("node") != F.col("citer")).distinct()


def significance(citers: DataFrame) -> DataFrame:
    """``(node, significance)``: number of citers per node."""
    return citers.groupBy("node").agg(F.count(F.lit(1)).alias("significance"))


def most_significant(directed: DataFrame, k: int = 10) -> DataFrame:
    """``(node, significance)``: the ``k`` nodes with the most two-hop citers, ties by smaller id.

    All pairs grow with the square of the edges where hubs cite each other, so
    only nodes that can be among the first ``k`` have their citers listed. A
    node has at most as many as its citers and theirs add up to. The ``k``
    nodes with the greatest such sums are counted first; after that, only
    nodes whose sum comes before the last of these are left to count.
    """
    edges = directed.where(F.col("src") != F.col("dst"))
    cited = edges.groupBy(F.col("dst").alias("src")).agg(F.count(F.lit(1)).alias("n"))
    most = (edges.join(cited, "src", "left").groupBy(F.col("dst").alias("node"))
            .agg(F.sum(1 + F.coalesce("n", F.lit(0))).alias("most")))
    work_dir(directed.sparkSession)
    most = most.checkpoint()
    order = [F.col("significance").desc(), F.col("node")]
    likely = most.orderBy(F.col("most").desc(), "node").limit(k).select("node")
    found = significance(two_hop_citers(directed, likely)).orderBy(*order).collect()
    if found:
        last = found[-1]
        likely = most.where((F.col("most") > last["significance"])
                            | ((F.col("most") == last["significance"]) & (F.col("node") <= F.lit(last["node"])))).select("node")
    return significance(two_hop_citers(directed, likely)).orderBy(*order).limit(k)


def reach_within(directed: DataFrame, k: int = 3, citers_per_part: int = 10_000) -> DataFrame:
    """``(node, citer, hops)``: every citer with a path of 1..k edges to
    ``node`` (itself excluded), with the shortest such length.

    There are far more such pairs than edges, so pairs are never shuffled.
    Citers are dealt into parts, and each part gets one copy of the edges
    within ``k`` steps of its citers; a breadth-first walk from each citer
    then gives its pairs once. A hub's references are sent once to a part,
    however many citers there cite the hub.
    """
    spark = directed.sparkSession
    edges = directed.select("src", "dst").dropna()
    citers = edges.select("src").distinct()
    parts = max(2 * spark.sparkContext.defaultParallelism, citers.count() // citers_per_part + 1)
    home = F.pmod(F.xxhash64("src"), F.lit(parts)).cast("int")
    stay_or_step = edges.unionByName(citers.select("src", F.col("src").alias("dst")))
    near = citers.select("src", home.alias("part"))
    for _ in range(k - 1):
        near = near.join(stay_or_step, "src").select(F.col("dst").alias("src"), "part").distinct()
    walked = (near.join(edges, "src").select("part", "src", "dst", (home == F.col("part")).alias("own"))
              .repartitionById(parts, "part").groupBy("part")
              .applyInArrow(_walk(k), StructType([directed.schema["src"], StructField("hops", IntegerType()),
                                                  StructField("nodes", ArrayType(directed.schema["dst"].dataType))])))
    return walked.select(F.explode("nodes").alias("node"), F.col("src").alias("citer"), "hops")


def _walk(k: int, pairs_per_batch: int = 1_000_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each ``own`` source of a part's edges, the nodes first reached after 1, 2, ... ``k`` steps."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches)
        coded = pa.concat_arrays(part["src"].chunks + part["dst"].chunks).dictionary_encode()
        ids, (src, dst) = coded.dictionary, coded.indices.to_numpy().reshape(2, -1)
        order = np.argsort(src, kind="stable")
        dst, first = dst[order], np.searchsorted(src[order], np.arange(len(ids) + 1))
        seen, place = np.full(len(ids), -1), np.zeros(len(ids), np.int64)
        rows, pairs = [], 0

        def batch() -> pa.RecordBatch:
            sources, hops, reached = zip(*rows)
            ends = np.cumsum([0, *map(len, reached)], dtype=np.int32)
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(sources)), pa.array(hops, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends), ids.take(pa.array(np.concatenate(reached))))], ["src", "hops", "nodes"])

        for citer in np.unique(src[part["own"].to_numpy()]):
            seen[citer], front = citer, np.array([citer])
            for hop in range(1, k + 1):
                sizes = first[front + 1] - first[front]
                ends = np.cumsum(sizes)
                reached = dst[np.arange(ends[-1]) + np.repeat(first[front] - ends + sizes, sizes)]
                reached = reached[seen[reached] != citer]
                place[reached] = np.arange(len(reached))
                front = reached[place[reached] == np.arange(len(reached))]  # each node once
                if not len(front):
                    break
                seen[front] = citer
                rows.append((citer, hop, front))
                pairs += len(front)
            if pairs >= pairs_per_batch:
                yield batch()
                rows, pairs = [], 0
        if rows:
            yield batch()

    return walk


# Neighbourhoods, triplets and triangles ------------------------------------

def adjacency(und: DataFrame) -> DataFrame:
    """``(node, neighbors)``: ascending distinct neighbour ids."""
    return (both_directions(und).groupBy("node")
            .agg(F.array_sort(F.collect_list("nbr")).alias("neighbors")))


def triplet_count(und: DataFrame) -> DataFrame:
    """``(triplets)``: sum over nodes of d(d-1)/2."""
    d = degrees(und)
    return d.agg(F.coalesce(F.sum(F.expr("degree * (degree - 1) div 2")), F.lit(0))
                 .cast("bigint").alias("triplets"))


def _ranked(und: DataFrame) -> DataFrame:
    """Edges oriented from lower to higher ``(degree, id)``: ``(u, v)``."""
    d = degrees(und)
    da, db = d.alias("da"), d.alias("db")
    e = (und.join(da, F.col("a") == F.col("da.node"))
         .join(db, F.col("b") == F.col("db.node"))
         .select("a", "b", F.col("da.degree").alias("dga"), F.col("db.degree").alias("dgb")))
    a_first = (F.col("dga") < F.col("dgb")) | ((F.col("dga") == F.col("dgb")) & (F.col("a") < F.col("b")))
    return e.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))


def triangles(und: DataFrame) -> DataFrame:
    """``(x, y, z)``: each triangle once (``x`` its lowest-ranked node, ``y < z`` by id)."""
    work_dir(und.sparkSession)
    o = _ranked(und).checkpoint()  # both sides of the wedge join read one copy
    o1, o2 = o.alias("o1"), o.alias("o2")
    wedges = (o1.join(o2, (F.col("o1.u") == F.col("o2.u")) & (F.col("o1.v") < F.col("o2.v")))
              .select(F.col("o1.u").alias("x"), F.col("o1.v").alias("y"), F.col("o2.v").alias("z")))
    return wedges.join(und, (F.col("y") == F.col("a")) & (F.col("z") == F.col("b")), "left_semi")


def triangle_count(und: DataFrame) -> DataFrame:
    """``(triangles)``: number of sets of three pairwise adjacent nodes."""
    return triangles(und).agg(F.count(F.lit(1)).cast("bigint").alias("triangles"))


def approx_triangle_count(und: DataFrame, samples: int = 1_000_000) -> DataFrame:
    """``(triangles_est)``: the number of triangles, from about ``samples`` evenly spread wedges.

    Edges point from lower to higher ``(degree, id)``, so a triangle is one
    closed wedge and a node has at most sqrt(2 * edges) edges out. Every wedge of a
    node has a number; a fixed step through the numbers, from a start that
    depends on the node, picks those that are looked up, and only they are
    made. The relative standard error is at most one over the root of the closed
    wedges found: 0.4% if one in fifteen closes. A graph with fewer wedges than
    ``samples`` is counted whole.
    """
    work_dir(und.sparkSession)
    out = _ranked(und).groupBy("u").agg(F.array_sort(F.collect_list("v")).alias("out")).where(F.size("out") > 1)
    out = out.withColumn("wedges", F.expr("size(out) * (size(out) - 1L) div 2")).checkpoint()  # counted first, then sampled
    step = F.greatest(out.agg(F.sum("wedges")).scalar() / F.lit(float(samples)), F.lit(1.0))
    start = F.pmod(F.xxhash64("u"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    out = out.withColumn("step", step).withColumn("picks", F.ceil(F.col("wedges") / F.col("step") - start).cast("long"))
    drawn = (out.where("picks > 0").select("out", "step", start.alias("start"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("picks") - 1)).alias("pick"))
             .select("out", "step", F.floor((F.col("pick") + F.col("start")) * F.col("step")).alias("number")))
    # Wedge number j * (j - 1) / 2 + i joins neighbours i < j.
    j = F.floor((F.lit(1.0) + F.sqrt(F.lit(1.0) + 8 * F.col("number"))) / 2)
    pairs = (drawn.withColumn("j", j).withColumn("i", F.col("number") - F.expr("j * (j - 1) div 2"))
             .select("step", F.get("out", F.col("i").cast("int")).alias("a"), F.get("out", F.col("j").cast("int")).alias("b")))
    return pairs.join(und, ["a", "b"], "left_semi").agg(F.coalesce(F.sum("step"), F.lit(0.0)).alias("triangles_est"))


def node_triangles(und: DataFrame) -> DataFrame:
    """``(node, degree, triangles, local_cc)`` for every node with a neighbour."""
    per_node = (triangles(und).select(F.explode(F.array("x", "y", "z")).alias("node"))
                .groupBy("node").agg(F.count(F.lit(1)).alias("t")))
    d = degrees(und)
    out = d.join(per_node, "node", "left").select(
        "node", "degree", F.coalesce("t", F.lit(0)).cast("bigint").alias("triangles"))
    local = F.when(F.col("degree") >= 2,
                   2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)))
    return out.withColumn("local_cc", local.cast("double"))


def clustering_coefficient(und: DataFrame) -> DataFrame:
    """``(triplets, triangles, gcc)`` with gcc = 3 * triangles / triplets (NULL without triplets).

    The two totals are combined by a union and one more aggregate, not a join.
    """
    parts = (triplet_count(und).select("triplets", F.lit(None).cast("bigint").alias("triangles"))
             .unionByName(triangle_count(und).select(F.lit(None).cast("bigint").alias("triplets"), "triangles")))
    both = parts.agg(F.max("triplets").alias("triplets"), F.max("triangles").alias("triangles"))
    return both.select("triplets", "triangles",
                       F.when(F.col("triplets") > 0, 3.0 * F.col("triangles") / F.col("triplets"))
                       .cast("double").alias("gcc"))


# Directed 3-cycles ----------------------------------------------------------

def three_cycles(directed: DataFrame) -> DataFrame:
    """``(v, p, q)``: each directed cycle ``v -> p -> q -> v`` on three distinct
    nodes once, ``v`` being its lowest ``(degree, id)`` node.

    Both the out-edge ``v -> p`` and the in-edge ``q -> v`` lead to higher
    ranked nodes, so pairs per node are bounded as in triangle listing.
    """
    d = directed.where(F.col("src") != F.col("dst"))
    deg = degrees(undirected_edges(d))
    ds, dd = deg.alias("ds"), deg.alias("dd")
    work_dir(directed.sparkSession)
    ranked = (d.join(ds, F.col("src") == F.col("ds.node")).join(dd, F.col("dst") == F.col("dd.node"))
              .select("src", "dst", F.col("ds.degree").alias("gs"), F.col("dd.degree").alias("gd"))
              .checkpoint())
    src_low = (F.col("gs") < F.col("gd")) | ((F.col("gs") == F.col("gd")) & (F.col("src") < F.col("dst")))
    out_hi = ranked.where(src_low).select(F.col("src").alias("v"), F.col("dst").alias("p"))
    in_hi = ranked.where(~src_low).select(F.col("dst").alias("v"), F.col("src").alias("q"))
    pairs = out_hi.join(in_hi, "v").where(F.col("p") != F.col("q"))
    return pairs.join(d, (F.col("p") == F.col("src")) & (F.col("q") == F.col("dst")), "left_semi")


def cycle_count(directed: DataFrame) -> DataFrame:
    """``(cycles)``: directed cycles on three distinct nodes; rotations count once."""
    return three_cycles(directed).agg(F.count(F.lit(1)).cast("bigint").alias("cycles"))


def cycle_edges(directed_with_loops: DataFrame) -> DataFrame:
    """``(src, dst)``: distinct edges ``a -> b`` with some ``c`` (possibly ``a``
    or ``b``) having ``b -> c`` and ``c -> a``.

    That is every self-loop; every edge whose reverse exists when either end
    has a self-loop; and every edge of a directed cycle on three distinct nodes.
    """
    e = directed_with_loops
    loops = e.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    plain = e.where(F.col("src") != F.col("dst"))
    rev = plain.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = plain.join(rev, ["src", "dst"], "left_semi")
    with_loop = (mutual.join(loops.withColumnRenamed("node", "src"), "src", "left_semi")
                 .unionByName(mutual.join(loops.withColumnRenamed("node", "dst"), "dst", "left_semi")
                              .select("src", "dst")))
    cyc = three_cycles(plain).select(F.explode(F.array(
        F.struct(F.col("v").alias("src"), F.col("p").alias("dst")),
        F.struct(F.col("p").alias("src"), F.col("q").alias("dst")),
        F.struct(F.col("q").alias("src"), F.col("v").alias("dst")))).alias("e")).select("e.*")
    self_loops = loops.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    return self_loops.unionByName(with_loop).unionByName(cyc).distinct()


# Related nodes and cores -----------------------------------------------------

def cited_together(directed: DataFrame, k: int = 10) -> DataFrame:
    """``(node, related, n)``: for each node the ``k`` nodes most often cited with it.

    ``n`` counts the nodes that cite both; ties go to the smaller id. Pairs are
    made per citing node, so the work follows the length of reference lists
    and not how often a hub is cited.
    """
    one, other = directed.toDF("src", "a"), directed.toDF("src", "b")
    pairs = one.join(other, "src").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    sides = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("related")),
                                           F.struct(F.col("b").alias("node"), F.col("a").alias("related")))).alias("s"), "n")
    best = Window.partitionBy("node").orderBy(F.col("n").desc(), "related")
    return (sides.select("s.*", "n").withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= k).drop("place"))


def core_numbers(und: DataFrame, links_per_part: int = 1_000_000, rounds_per_job: int = 8) -> DataFrame:
    """``(node, core)``: the greatest k such that the node is in a set whose members each have k neighbours in it.

    Starts from the degrees and gives every node the h-index of its neighbours'
    values until nothing changes (Lu et al., "The H-index of a network node",
    2016). Values only fall, so an unchanged total means the end.

    Nodes are dealt into parts, each of which keeps its links as a few arrays. In
    a round, a part tells every other the values of the nodes that have
    neighbours there: once a node, however many these are, and without ids,
    since both know which nodes they are and in what order. A task holds four
    bytes for each link of its part, so a hub's links stay together.
    """
    spark = und.sparkSession
    work_dir(spark)
    parts = max(2 * spark.sparkContext.defaultParallelism, 2 * und.count() // links_per_part + 1)
    links = both_directions(und)
    links = links.select(*(F.pmod(F.xxhash64(c), F.lit(parts)).cast("int").alias(p) for c, p in (("node", "part"), ("nbr", "other"))), "node", "nbr")
    numbers = ArrayType(IntegerType())
    pieces = links.groupBy("part").applyInArrow(_piece, StructType(
        [links.schema["part"], StructField("nodes", ArrayType(und.schema["a"].dataType)),
         *(StructField(c, numbers) for c in ("degrees", "heard", "others", "told", "ends"))])).repartition(parts, "part").checkpoint()
    values = spark.createDataFrame([], "part int, other int, cores array<int>")
    total = None
    while True:
        for _ in range(rounds_per_job):
            values = pieces.groupBy("part").cogroup(values.groupBy("part")).applyInArrow(_h_indexes, values.schema)
        values = values.checkpoint()
        own = values.where("other is null")
        now = own.select(F.explode("cores").alias("core")).agg(F.sum("core")).first()[0]
        if now == total:
            return (pieces.select("part", "nodes").join(own.hint("merge"), "part").select(F.explode(F.arrays_zip("nodes", "cores")).alias("n"))
                    .select(F.col("n.nodes").alias("node"), F.col("n.cores").cast("bigint").alias("core")))
        total = now


def _numbered(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in order, and each row's place among them."""
    coded = pa.concat_arrays(column.chunks).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    place = np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    return coded.dictionary.take(order), place[coded.indices.to_numpy()]


def _piece(links: pa.Table) -> pa.Table:
    """One part's nodes with what they hear from other parts and tell them.

    ``heard`` has, node by node, each neighbour's place among all values that
    arrive, which are in the order of part and id. ``told`` has the places of
    the nodes whose values go to each of ``others``, up to its ``ends``.
    """
    other = links["other"].to_numpy().astype(np.int64)
    (nodes, node), (nbrs, nbr) = _numbered(links["node"]), _numbered(links["nbr"])
    heard = np.unique(other * len(nbrs) + nbr, return_inverse=True)[1][np.argsort(node, kind="stable")]
    to, told = np.divmod(np.unique(other * len(nodes) + node), len(nodes))
    others, sizes = np.unique(to, return_counts=True)
    columns = (pa.array(c, pa.int32()) for c in (np.bincount(node), heard, others, told, np.cumsum(sizes)))
    return pa.table([links["part"][:1], *(pa.ListArray.from_arrays([0, len(c)], c) for c in (nodes, *columns))],
                    ["part", "nodes", "degrees", "heard", "others", "told", "ends"])


def _h_indexes(piece: pa.Table, values: pa.Table) -> pa.Table:
    """For each node of a part the greatest h for which h neighbours have values of h or more.

    Returns them for each part that has neighbours, and all of them with no ``other``.
    """
    degrees, heard, others, told, ends = (piece[c].chunk(0).flatten().to_numpy().astype(np.int64)
                                          for c in ("degrees", "heard", "others", "told", "ends"))
    own, highest = np.repeat(np.arange(len(degrees)), degrees), np.repeat(degrees, degrees)
    if values.num_rows:
        arrived = values.filter(pc.is_valid(values["other"])).sort_by("other")["cores"].combine_chunks().flatten().to_numpy()
        neighbours = np.minimum(arrived[heard], highest)
    else:
        neighbours = highest
    # A node has a place for every value from its degree down to 0. Adding up from the left counts neighbours of that value or more.
    before = np.cumsum(degrees) - degrees
    start = before + np.arange(len(degrees))
    level = np.repeat(start + degrees, degrees + 1) - np.arange(len(own) + len(degrees))
    reached = np.cumsum(np.bincount((start + degrees)[own] - neighbours, minlength=len(level))) - np.repeat(before, degrees + 1)
    cores = np.maximum.reduceat(np.minimum(level, reached), start).astype(np.int32)
    part = piece["part"][0].as_py()
    sent = pa.ListArray.from_arrays(np.array([0, *ends, len(told) + len(cores)], np.int32), np.concatenate([cores[told], cores]))
    return pa.table({"part": pa.array([*others, part], pa.int32()), "other": pa.array([part] * len(others) + [None], pa.int32()), "cores": sent})


# Connected components --------------------------------------------------------

def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """``(node, component)``: the smallest node id of each node's component.

    Alternates the large-star and small-star edge rewrites of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014) until the edge set
    stops changing, which takes O(log^2 n) rounds; every round is a few
    aggregates and joins over the current edges, checkpointed to cut lineage.
    Nodes that appear only in self-loops are their own component.
    """
    present = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    nodes = (present.select(F.col(src).alias("node"))
             .unionByName(present.select(F.col(dst).alias("node"))).distinct())
    work_dir(edges.sparkSession)
    cur = (undirected_edges(present, src, dst)
           .select(F.col("b").alias("u"), F.col("a").alias("v")).checkpoint())
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(cur)).checkpoint()
        if nxt.count() == cur.count() and nxt.join(cur, ["u", "v"], "left_anti").isEmpty():
            cur = nxt
            break
        cur = nxt
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    links = (cur.select(F.col("u").alias("node"), F.col("v").alias("m"))
             .unionByName(cur.select(F.col("v").alias("node"), F.col("u").alias("m"))))
    best = links.groupBy("node").agg(F.min("m").alias("m"))
    return (nodes.join(best, "node", "left")
            .select("node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("component")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour-or-self."""
    b = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = b.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (b.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    o = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = o.groupBy("u").agg(F.min("v").alias("m"))
    linked = o.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    out = linked.unionByName(centre).where(F.col("u") != F.col("v"))
    return out.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


# Stationary rank -----------------------------------------------------------

def stationary_rank(directed: DataFrame, damping: float = 0.85, rel_tol: float = 5e-5,
                    max_rounds: int = 1000, rounds_per_check: int = 10) -> DataFrame:
    """``(node, rank)``: the PageRank vector with uniform teleport and dangling mass.

    The ranks solve rank = (1-d)/N + d * (sum of rank(u)/outdeg(u) over
    in-edges + dangling mass / N). Because the teleport and dangling terms
    are the same for every node, rank = y / sum(y) where y = 1 + d * A y
    (A spreads each node's value over its out-edges). Iterating y needs no
    global total per round, so ``rounds_per_check`` rounds are chained lazily
    and run as one job, which also checkpoints the result to cut lineage.
    Iteration stops when no value changed by more than ``rel_tol`` relative
    in the last round; the error shrinks by about d per round, so what
    remains is near rel_tol * d / (1-d) (3e-4 by default), inside 0.1%.

    Every node also gets a zero-weight edge to itself, so one join of the
    edges with the values and one aggregate by target give each node's new
    value and its previous one; a round refers to the previous values once.
    """
    spark = directed.sparkSession
    work_dir(spark)
    nodes = (directed.select(F.col("src").alias("node"))
             .unionByName(directed.select(F.col("dst").alias("node"))).distinct())
    outdeg = directed.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("outdeg"))
    edges = (directed.join(outdeg, directed["src"] == outdeg["node"])
             .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"), F.lit(False).alias("own")))
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("w"),
                       F.lit(True).alias("own"))
    weights = edges.unionByName(own).repartition(shuffle_partitions(spark), "src").checkpoint()
    values = nodes.select("node", F.lit(1.0).alias("y"), F.lit(None).cast("double").alias("prev"))
    for round_no in range(1, max_rounds + 1):
        spread = weights.join(values.select(F.col("node").alias("src"), "y"), "src")
        values = (spread.groupBy(F.col("dst").alias("node"))
                  .agg((1.0 + damping * F.sum(F.col("y") * F.col("w"))).alias("y"),
                       F.max(F.when(F.col("own"), F.col("y"))).alias("prev")))
        if round_no % rounds_per_check == 0 or round_no == max_rounds:
            values = values.checkpoint()
            change = values.agg(F.max(F.abs(F.col("y") - F.col("prev")) / F.col("y"))).first()[0]
            if change is None or change <= rel_tol:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    total = values.agg(F.sum("y")).first()[0]
    return values.select("node", (F.col("y") / F.lit(total)).alias("rank"))
