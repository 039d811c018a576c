"""Jobs: the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.plans import network
from flightdeck.sources.tables import FlightTables


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every airport over the flight-weighted route graph."""
    return network.airport_pagerank(FlightTables(spark, tables_dir).flights)


def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of airports linked by any flight, ignoring direction."""
    return network.route_network_components(FlightTables(spark, tables_dir).flights)


def hub_reachability_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest flight legs from the busiest origin to every reachable airport."""
    return network.hub_reachability_hops(FlightTables(spark, tables_dir).flights)


HUB_REACHABILITY_HOPS_SQL = """
WITH RECURSIVE
edges AS (
  SELECT DISTINCT origin AS src, destination AS dst FROM flights
  WHERE origin IS NOT NULL AND origin <> '' AND destination IS NOT NULL AND destination <> ''
    AND origin <> destination),
hub AS (
  SELECT origin FROM flights WHERE origin IS NOT NULL AND origin <> ''
  GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
bound AS (SELECT count(DISTINCT src) + 1 AS n FROM edges),
walk(node, hops) AS (
  SELECT origin, 0 FROM hub
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.hops < (SELECT n FROM bound))
SELECT node AS airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node
"""
