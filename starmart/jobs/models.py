"""Planning model jobs: delivery zones, demand forecast and churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import models as MD
from starmart.sources import tables


def route_zones(spark: SparkSession, root: str) -> DataFrame:
    """Delivery zones of each distributor's outlets (k-means on their locations)."""
    return MD.route_zones(tables.maestro(spark, root))


def demand_forecast_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units forecast per distributor and SKU for the four weeks after training."""
    return MD.demand_forecast_weekly(tables.ventas(spark, root))


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Risk that each open outlet closes its account."""
    return MD.churn_risk_model(tables.ventas(spark, root), tables.maestro(spark, root))
