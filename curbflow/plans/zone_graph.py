"""Graph analytics with taxi zones as nodes and green trip routes as edges.

Trips are scanned once and aggregated by route. All later iterations run on those aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.communities import find_communities
from curbflow.operators.graphs import shortest_paths
from curbflow.operators.joins import filter_by_zones
from curbflow.operators.pagerank import pagerank
from curbflow.plans.questions import PICKUP_ZONE
from curbflow.plans.reports import ROUTE, compute_route_durations
from curbflow.sources.dataset import read_tables


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count."""
    return pagerank(_build_nodes(zones), _build_edges(trips, zones)).toDF(
        "location_id", "score"
    )


def find_fastest_paths(
    trips: DataFrame, zones: DataFrame, start_zone: str = PICKUP_ZONE
) -> DataFrame:
    """Find the shortest travel time from ``start_zone`` to each zone, weighting edges by median trip duration."""
    routes = filter_by_zones(compute_route_durations(trips), zones, "pu", "do")
    edges = (
        routes.select(*ROUTE, "median_seconds")
        .toDF("src", "dst", "length")
        .filter("src != dst")
    )
    distances = shortest_paths(
        _build_nodes(zones.filter(F.col("zone") == start_zone)), edges
    )
    paths = distances.toDF("location_id", "travel_seconds", "legs")
    return zones.select("location_id").join(paths, "location_id", "left")


def detect_service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Group zones into service areas using community detection on the trip graph, excluding self-loops."""
    communities = find_communities(_build_edges(trips, zones).filter("src != dst"))
    return communities.toDF("location_id", "community_id", "trip_ends")


def _build_nodes(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("location_id").alias("node"))


def _build_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    routes = filter_by_zones(trips.groupBy(*ROUTE).count(), zones, "pu", "do")
    return routes.toDF("src", "dst", "weight")


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's weighted PageRank in the green trip graph."""
    return rank_zones(*read_tables(spark, data_dir, "trip", "taxi_zone"))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time from Astoria to each zone, based on median trip durations."""
    return find_fastest_paths(*read_tables(spark, data_dir, "trip", "taxi_zone"))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service areas detected in the green trip graph."""
    return detect_service_areas(*read_tables(spark, data_dir, "trip", "taxi_zone"))
