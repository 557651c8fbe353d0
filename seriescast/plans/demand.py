"""Demand forecasting jobs for orders per region and shipments per supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, zeroifnull

from seriescast.functions.numeric import finite_or_null
from seriescast.operators.forecast import (
    SUMMARY_COLUMNS,
    sort_by_forecast_mean,
    outlook,
)
from seriescast.operators.series import ColumnRoles, fill_calendar
from seriescast.operators.trends import (
    forecast_linear_trend,
    compute_linear_trend_stats,
)
from seriescast.plans.tables import table

REGION_KEYS = ("region",)
SUPPLIER_QUANTITY_ROLES = ColumnRoles(("l_suppkey",), "quantity", ("lines",))


def region_order_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trend of each region's daily orders over the next 90 days with the last 90."""
    orders_df = table(spark, data_dir, "orders")
    stats_df = (
        compute_linear_trend_stats(
            orders_df, ["o_custkey"], to_date("o_orderdate"), lit(1)
        )
        .join(table(spark, data_dir, "customer"), col("o_custkey") == col("c_custkey"))
        .join(
            table(spark, data_dir, "nation"), col("c_nationkey") == col("n_nationkey")
        )
        .join(
            table(spark, data_dir, "region"), col("n_regionkey") == col("r_regionkey")
        )
        .withColumnRenamed("r_name", "region")
    )
    return sort_by_forecast_mean(
        forecast_linear_trend(stats_df, REGION_KEYS), REGION_KEYS
    )


def supplier_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each supplier's daily shipped quantity, using line item count as a regressor."""
    keys = SUPPLIER_QUANTITY_ROLES.keys
    shipments_df = (
        table(spark, data_dir, "lineitem")
        .where(col("l_suppkey").isNotNull() & col("l_shipdate").isNotNull())
        .groupBy(*keys, to_date("l_shipdate").alias("date"))
        .agg(
            zeroifnull(F.sum(finite_or_null(col("l_quantity")))).alias("quantity"),
            count("*").alias("lines"),
        )
    )
    return outlook(fill_calendar(shipments_df, keys), SUPPLIER_QUANTITY_ROLES).select(
        *keys, *SUMMARY_COLUMNS
    )
