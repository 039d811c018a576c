"""The route network: airports as nodes, flights as edges.

Edges come from flight rows whose origin and destination are both present
and non-empty.  The edge table is aggregated per (origin, destination)
first, so iterations run over at most one row per route, never over
flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators import graph
from flightdeck.operators.ranking import top_k
from flightdeck.session import checkpointed


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def route_edges(flights: DataFrame) -> DataFrame:
    """(src, dst, weight): flight rows per directed route between different airports."""
    return (
        flights.where(_present("origin") & _present("destination") & (F.col("origin") != F.col("destination")))
        .groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def airports_in_network(flights: DataFrame) -> DataFrame:
    """Every non-empty origin or destination value, once."""
    origins = flights.where(_present("origin")).select(F.col("origin").alias("node"))
    dests = flights.where(_present("destination")).select(F.col("destination").alias("node"))
    return origins.unionByName(dests).distinct()


def airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every airport over the flight-weighted route graph (ranks sum to 1)."""
    nodes = airports_in_network(flights).transform(checkpointed)
    ranks = graph.pagerank(nodes, route_edges(flights), damping)
    return ranks.select(F.col("node").alias("airport"), "rank")


def route_network_components(flights: DataFrame) -> DataFrame:
    """Per airport: its connected group (named by the smallest code) and the group size."""
    nodes = airports_in_network(flights).transform(checkpointed)
    labels = graph.connected_components(nodes, route_edges(flights))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("airport"), "component", "size")


def busiest_origin(flights: DataFrame) -> str | None:
    """The non-empty origin with the most rows, ties to the smaller code."""
    counts = flights.where(_present("origin")).groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    row = top_k(counts, 1, F.col("n").desc(), F.col("origin").asc()).first()
    return None if row is None else row["origin"]


def hub_reachability_hops(flights: DataFrame) -> DataFrame:
    """Fewest flight legs from the busiest origin to every airport reachable from it."""
    hub = busiest_origin(flights)
    if hub is None:
        return flights.sparkSession.createDataFrame([], "airport string, hops int")
    hops = graph.bfs_hops(route_edges(flights), hub)
    return hops.select(F.col("node").alias("airport"), "hops")
