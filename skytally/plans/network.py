"""The route network: airports as nodes, flown routes as edges.

Edges are reduced to distinct airport pairs before any iteration, so the
iterative algorithms below work on a graph bounded by the number of airports
squared, whatever the traffic volume. Each algorithm is a loop of DataFrame
joins and aggregations; every few rounds the state is checkpointed to the
shared checkpoint folder, which cuts the growing lineage and lets a lost
executor be recovered from files instead of by replaying every round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.config import BROADCAST_MAX_ROWS
from skytally.operators import asc, desc, top_rows
from skytally.plans import raw_zone

_ORIGIN, _DEST = "origin_airport_iata", "destination_airport_iata"


def _node_hint(n_nodes: int):
    """Broadcast hint for per-node state, decided once from the node count."""
    return F.broadcast if n_nodes <= BROADCAST_MAX_ROWS else (lambda d: d)


def route_edges(raw: DataFrame, drop_loops: bool = False) -> DataFrame:
    """Distinct directed (src, dst) routes with both codes non-NULL."""
    p = raw_zone.prepare(raw).where(F.col(_ORIGIN).isNotNull() & F.col(_DEST).isNotNull())
    e = p.select(F.col(_ORIGIN).alias("src"), F.col(_DEST).alias("dst")).distinct()
    if drop_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e


def route_nodes(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL airport codes found on either side."""
    p = raw_zone.prepare(raw)
    return (
        p.select(F.col(_ORIGIN).alias("node"))
        .unionByName(p.select(F.col(_DEST).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, rounds_per_check: int = 4
) -> DataFrame:
    """(node, component) with the component named by its smallest node.

    Min-label propagation over undirected edges: each round every node takes
    the smallest label among itself and its neighbours, until no label moves.
    Rounds grow with the network's diameter, which is small for route maps.
    A batch of rounds is planned lazily and run as one job; the labels are
    then checkpointed and compared with the batch's start.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        new = labels
        for _ in range(rounds_per_check):
            offered = und.join(new.withColumnRenamed("node", "src"), "src").select(
                F.col("dst").alias("node"), "label"
            )
            new = new.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        new = new.checkpoint()
        moved = new.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label"))
        labels = new
        if moved.isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))


def route_network_components(raw: DataFrame) -> DataFrame:
    """Per airport: its connected route network (smallest code) and that network's size."""
    comp = connected_components(route_nodes(raw), route_edges(raw))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("airport_iata"), "component", "component_size"
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    rounds_per_check: int = 8,
    edges_per_part: int = 200_000,
) -> DataFrame:
    """Stationary PageRank with uniform teleport and dangling mass spread evenly.

    With both spread uniformly, the solution is proportional to the fixed
    point of x = 1/N + d * M x, where M moves each node's score along its
    out-edges; dangling nodes simply pass nothing on. So the loop needs no
    per-round global sum, and the result is x scaled to sum to 1. The error
    shrinks by a factor `damping` per round.

    Only the inflow of each node is carried between rounds (a node without
    in-edges keeps the base score). The edge table is hash-partitioned by
    source once; each round's inflow comes out of an aggregation partitioned
    by node, so the next join is co-partitioned and a round costs one shuffle.
    A batch of rounds is planned lazily and runs as one job; the inflow is then
    checkpointed (cutting the lineage) and the loop stops once the largest
    change over the batch, relative to the score, is below `tol`.
    """
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank"))
    spark = nodes.sparkSession
    base = F.lit(1.0 / n_nodes)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    moves = edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint()
    # One shuffle partition per `edges_per_part` edges: a route map of a few
    # thousand airports needs one or two, a denser graph gets more.
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(configured, -(-moves.count() // edges_per_part)))
    moves = moves.repartition(parts, "src").checkpoint()

    def next_inflow(inflow: DataFrame | None) -> DataFrame:
        if inflow is None:
            x_src = base
            joined = moves
        else:
            joined = moves.join(inflow.withColumnRenamed("node", "src"), "src", "left")
            x_src = base + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
        # The explicit partition count keeps a small graph in few tasks and fixes the layout for the next join.
        return (
            joined.select(F.col("dst").alias("node"), (F.col("w") * x_src).alias("part"))
            .repartition(parts, "node").groupBy("node").agg(F.sum("part").alias("inflow"))
        )

    inflow = next_inflow(None).checkpoint()
    inflow = _pagerank_rounds(inflow, next_inflow, rounds_per_check, damping, n_nodes, tol)
    scores = nodes.select("node").join(inflow, "node", "left").select(
        "node", (base + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x")
    ).checkpoint()
    total = scores.agg(F.sum("x")).first()[0]
    return scores.select("node", (F.col("x") / F.lit(total)).alias("pagerank"))


def _pagerank_rounds(inflow, next_inflow, rounds_per_check, damping, n_nodes, tol):
    while True:
        y = inflow
        for _ in range(rounds_per_check):
            y = next_inflow(y)
        step = y.join(inflow.withColumnRenamed("inflow", "prev"), "node", "full").checkpoint()
        change = step.select(
            F.max(
                F.abs(F.coalesce(F.col("inflow"), F.lit(0.0)) - F.coalesce(F.col("prev"), F.lit(0.0)))
                * F.lit(damping * n_nodes)
            )
        ).first()[0]
        inflow = step.select("node", "inflow")
        if change is not None and change < tol:
            return inflow


def airport_pagerank(raw: DataFrame) -> DataFrame:
    """PageRank of every airport over distinct directed routes (no self-loops)."""
    pr = pagerank(route_nodes(raw), route_edges(raw, drop_loops=True))
    return pr.select(F.col("node").alias("airport_iata"), "pagerank")


def busiest_origin(raw: DataFrame) -> str | None:
    """The origin code with the most distinct flights departing, ties to the smallest."""
    p = raw_zone.prepare(raw).where(F.col(_ORIGIN).isNotNull())
    per = p.groupBy(_ORIGIN).agg(F.count_distinct("id").alias("flights"))
    row = top_rows(per, [desc("flights"), asc(_ORIGIN)]).first()
    return None if row is None else row[_ORIGIN]


def hop_distance(edges: DataFrame, source: str) -> DataFrame:
    """(node, hops): fewest directed edges from `source` to each reachable node.

    Breadth-first search as a loop of joins: each round extends the frontier by
    one edge and keeps only nodes not reached before.
    """
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0)], "node string, hops int").checkpoint()
    frontier = reached
    e = edges.select("src", "dst").checkpoint()
    hint = _node_hint(e.select("src").unionByName(e.select(F.col("dst").alias("src"))).distinct().count())
    for depth in count(1):
        step = (
            e.join(hint(frontier.select(F.col("node").alias("src"))), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .select("node", F.lit(depth).alias("hops"))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached


def hub_hop_distance(raw: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure airport to every reachable airport."""
    hub = busiest_origin(raw)
    spark = raw.sparkSession
    if hub is None:
        return spark.createDataFrame([], "airport_iata string, hops int")
    hops = hop_distance(route_edges(raw), hub)
    return hops.select(F.col("node").alias("airport_iata"), F.col("hops").cast("int").alias("hops"))


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
ROUTE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE rf AS (
  SELECT nullif(origin_airport_iata, 'N/A') AS o, nullif(destination_airport_iata, 'N/A') AS d
  FROM raw_flight
), nodes AS (
  SELECT o AS node FROM rf WHERE o IS NOT NULL
  UNION SELECT d FROM rf WHERE d IS NOT NULL
), und AS (
  SELECT o AS src, d AS dst FROM rf WHERE o IS NOT NULL AND d IS NOT NULL
  UNION SELECT d, o FROM rf WHERE o IS NOT NULL AND d IS NOT NULL
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.node, und.dst FROM reach JOIN und ON und.src = reach.other
), comp AS (
  SELECT node, min(other) AS component FROM reach GROUP BY node
)
SELECT node AS airport_iata, component,
       count(*) OVER (PARTITION BY component)::BIGINT AS component_size
FROM comp
"""

HUB_HOP_DISTANCE_SQL = """
WITH RECURSIVE rf AS (
  SELECT nullif(origin_airport_iata, 'N/A') AS o, nullif(destination_airport_iata, 'N/A') AS d, id
  FROM raw_flight
), edges AS (
  SELECT DISTINCT o AS src, d AS dst FROM rf WHERE o IS NOT NULL AND d IS NOT NULL
), hub AS (
  SELECT o AS node FROM rf WHERE o IS NOT NULL GROUP BY o
  ORDER BY count(DISTINCT id) DESC, o LIMIT 1
), n AS (
  SELECT count(*) AS k FROM (SELECT src FROM edges UNION SELECT dst FROM edges)
), bfs(node, hops) AS (
  SELECT node, 0 FROM hub
  UNION
  SELECT edges.dst, bfs.hops + 1 FROM bfs JOIN edges ON edges.src = bfs.node, n
  WHERE bfs.hops < n.k
)
SELECT node AS airport_iata, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
"""
