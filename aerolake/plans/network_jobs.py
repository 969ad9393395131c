"""Route-network jobs over the stored flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import network
from aerolake.operators.sequences import busiest_origin
from aerolake.sources.tables import read_flights


def route_network_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport importance in the route network, routes weighted by flights."""
    return network.pagerank(network.route_edges(read_flights(spark, tables_dir)))


def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of airports in the route network."""
    return network.connected_components(network.route_edges(read_flights(spark, tables_dir)))


def hub_hop_distance(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Fewest legs from the hub to every reachable airport."""
    flights = read_flights(spark, tables_dir)
    if source is None:
        source = busiest_origin(flights)
    return network.hop_distances(network.route_edges(flights), source)
