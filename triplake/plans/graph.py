"""Graph reports over the flow of refined trips between location codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake import tables
from triplake.operators import graph as G
from triplake.operators.refine import refine_trips


def _refined(spark: SparkSession, root: str) -> DataFrame:
    return refine_trips(tables.trip_records(spark, root))


def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank(_refined(spark, root), damping=0.85, tolerance=1e-12)


def zone_flow_components(spark: SparkSession, root: str) -> DataFrame:
    return G.connected_components(_refined(spark, root))


def zone_hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    return G.hops_from(_refined(spark, root))
