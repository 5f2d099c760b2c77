"""Citation-graph jobs over the ``citations`` table (``citing`` cites ``cited``).

Query functions take ``(spark, data_dir)`` and return a DataFrame. ``*_SQL``
constants state the results in plain SQL over tables named like the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..sources.sinks import joined_line, write_lines
from ..session import scratch_path, work_dir
from ..sources.tables import read_table
from ..sources.text import read_edges, read_lines


def _citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citations").select(
        F.col("citing").alias("src"), F.col("cited").alias("dst"))


def _directed(spark, data_dir, keep_self_loops=False):
    """Distinct directed edges, materialized once: jobs read them in several
    branches, and a reliable checkpoint keeps them from being recomputed."""
    work_dir(spark)
    return graph.directed_edges(_citations(spark, data_dir), keep_self_loops=keep_self_loops).checkpoint()


def _undirected(spark, data_dir):
    """The simple undirected graph, materialized once for the same reason."""
    work_dir(spark)
    return graph.undirected_edges(_citations(spark, data_dir)).checkpoint()


def direct_citers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (patent, patent citing it) pairs."""
    return graph.direct_citers(_directed(spark, data_dir))


def two_hop_citers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents reaching each patent through one or two citations."""
    return graph.two_hop_citers(_directed(spark, data_dir))


def top_significant(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` patents with the most citers within two hops, ties by smaller id."""
    return graph.most_significant(_directed(spark, data_dir), k)


def reach_within_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Citers within ``k`` citations of each patent, with the shortest distance."""
    return graph.reach_within(_directed(spark, data_dir), k)


def citation_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted undirected neighbour list of every patent."""
    return graph.adjacency(_undirected(spark, data_dir))


def adjacency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour lists as the text lines that ``run_adjacency_job`` writes, read back."""
    folder = scratch_path(spark, "adjacency")
    run_adjacency_job(spark, data_dir, folder)
    return read_lines(spark, folder)


def related_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patents most often cited together with each patent."""
    return graph.cited_together(_directed(spark, data_dir)).withColumnRenamed("node", "patent")


def citation_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every patent: high in the densely linked heart, low at the fringe."""
    return graph.core_numbers(_undirected(spark, data_dir))


def triplet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected triplets of the undirected citation graph."""
    return graph.triplet_count(_undirected(spark, data_dir))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles of the undirected citation graph."""
    return graph.triangle_count(_undirected(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangle count estimated from a bounded sample of wedges."""
    return graph.approx_triangle_count(_undirected(spark, data_dir))


def node_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patent degree, triangles and local clustering coefficient."""
    return graph.node_triangles(_undirected(spark, data_dir))


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triplets, triangles and the global clustering coefficient."""
    return graph.clustering_coefficient(_undirected(spark, data_dir))


def cycle_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges on a closed walk of length three (self-loops kept)."""
    return graph.cycle_edges(_directed(spark, data_dir, keep_self_loops=True))


def cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed cycles on three distinct patents."""
    return graph.cycle_count(_directed(spark, data_dir))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected component (smallest member id) of every patent, direction ignored."""
    return graph.connected_components(_citations(spark, data_dir))


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary importance (PageRank, damping 0.85) of every patent."""
    return graph.stationary_rank(_directed(spark, data_dir))


# Complete jobs -------------------------------------------------------------

def run_significance_job(spark: SparkSession, data_dir: str, out_dir: str, k: int = 10) -> None:
    """Write the top-k significance ranking as tab-separated text."""
    write_lines(top_significant(spark, data_dir, k), out_dir, joined_line("\t", "node", "significance"),
                sort_by=[F.col("significance").desc(), F.col("node")], single_file=True)


def run_adjacency_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``node<TAB>n1,n2,...`` lines: each patent's sorted neighbours, comma-joined."""
    adj = citation_adjacency(spark, data_dir)
    line = F.concat_ws("\t", F.col("node").cast("string"), F.array_join(F.col("neighbors").cast("array<string>"), ","))
    write_lines(adj, out_dir, line)


def run_edge_ingest(spark: SparkSession, path: str, out_dir: str) -> None:
    """Write the typed edges of raw citation files, and the lines that hold none."""
    edges, quarantined = read_edges(spark, path)
    edges.write.mode("errorifexists").parquet(f"{out_dir}/edges")
    quarantined.write.mode("errorifexists").text(f"{out_dir}/quarantine")


def run_clustering_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write triplets, triangles and the coefficient as one tab-separated line."""
    write_lines(clustering_coefficient(spark, data_dir), out_dir,
                joined_line("\t", "triplets", "triangles", "gcc"), single_file=True)


# Plain-SQL statements of the results --------------------------------------

_E = """e AS (SELECT DISTINCT citing AS src, cited AS dst FROM citations
          WHERE citing IS NOT NULL AND cited IS NOT NULL AND citing <> cited)"""
_E_LOOPS = """el AS (SELECT DISTINCT citing AS src, cited AS dst FROM citations
          WHERE citing IS NOT NULL AND cited IS NOT NULL)"""
_U = """u AS (SELECT DISTINCT least(citing, cited) AS a, greatest(citing, cited) AS b FROM citations
          WHERE citing IS NOT NULL AND cited IS NOT NULL AND citing <> cited),
     nb AS (SELECT a AS node, b AS nbr FROM u UNION ALL SELECT b, a FROM u),
     deg AS (SELECT node, count(*) AS degree FROM nb GROUP BY node),
     tri AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM u e1 JOIN u e2 ON e1.a = e2.a AND e1.b < e2.b
             JOIN u e3 ON e3.a = e1.b AND e3.b = e2.b)"""

DIRECT_CITERS_SQL = f"WITH {_E} SELECT dst AS node, src AS citer FROM e"

TWO_HOP_CITERS_SQL = f"""
WITH {_E}
SELECT DISTINCT node, citer FROM (
  SELECT dst AS node, src AS citer FROM e
  UNION ALL
  SELECT e2.dst AS node, e1.src AS citer FROM e e1 JOIN e e2 ON e1.dst = e2.src WHERE e1.src <> e2.dst)
"""

TOP_SIGNIFICANT_SQL = f"""
SELECT node, count(*) AS significance FROM ({TWO_HOP_CITERS_SQL})
GROUP BY node ORDER BY significance DESC, node ASC LIMIT 10
"""

REACH_WITHIN_K_SQL = f"""
WITH {_E},
h AS (
  SELECT dst AS node, src AS citer, 1 AS hops FROM e
  UNION ALL
  SELECT e2.dst, e1.src, 2 FROM e e1 JOIN e e2 ON e1.dst = e2.src
  UNION ALL
  SELECT e3.dst, e1.src, 3 FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e2.dst = e3.src)
SELECT node, citer, CAST(min(hops) AS INTEGER) AS hops FROM h WHERE node <> citer GROUP BY node, citer
"""

CITATION_ADJACENCY_SQL = f"WITH {_U} SELECT node, list_sort(list(nbr)) AS neighbors FROM nb GROUP BY node"

ADJACENCY_TEXT_SQL = f"""
WITH {_U} SELECT node || chr(9) || array_to_string(list_sort(list(nbr)), ',') AS line FROM nb GROUP BY node
"""

RELATED_PATENTS_SQL = f"""
WITH {_E}
SELECT a.dst AS patent, b.dst AS related, count(*) AS n
FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY a.dst, b.dst
QUALIFY row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst) <= 10
"""

TRIPLET_COUNT_SQL = f"""
WITH {_U} SELECT CAST(coalesce(sum(degree * (degree - 1) // 2), 0) AS BIGINT) AS triplets FROM deg
"""

TRIANGLE_COUNT_SQL = f"WITH {_U} SELECT CAST(count(*) AS BIGINT) AS triangles FROM tri"

APPROX_TRIANGLE_COUNT_SQL = f"WITH {_U} SELECT CAST(count(*) AS DOUBLE) AS triangles_est FROM tri"

CLUSTERING_COEFFICIENT_SQL = f"""
WITH {_U},
t AS (SELECT CAST(coalesce(sum(degree * (degree - 1) // 2), 0) AS BIGINT) AS triplets FROM deg),
c AS (SELECT CAST(count(*) AS BIGINT) AS triangles FROM tri)
SELECT triplets, triangles,
       CASE WHEN triplets > 0 THEN 3.0 * triangles / triplets END::DOUBLE AS gcc
FROM t, c
"""

NODE_TRIANGLES_SQL = f"""
WITH {_U},
per AS (SELECT node, count(*) AS t FROM (SELECT unnest([x, y, z]) AS node FROM tri) GROUP BY node)
SELECT deg.node, deg.degree, CAST(coalesce(per.t, 0) AS BIGINT) AS triangles,
       CASE WHEN deg.degree >= 2 THEN 2.0 * coalesce(per.t, 0) / (deg.degree * (deg.degree - 1)) END::DOUBLE AS local_cc
FROM deg LEFT JOIN per ON deg.node = per.node
"""

CYCLE_EDGES_SQL = f"""
WITH {_E_LOOPS}
SELECT DISTINCT e1.src, e1.dst
FROM el e1 JOIN el e2 ON e2.src = e1.dst JOIN el e3 ON e3.src = e2.dst AND e3.dst = e1.src
"""

CYCLE_COUNT_SQL = f"""
WITH {_E}
SELECT CAST(count(*) AS BIGINT) AS cycles
FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e2.dst = e3.src AND e3.dst = e1.src
WHERE e1.src < e1.dst AND e1.src < e2.dst
"""
