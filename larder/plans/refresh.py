"""The whole warehouse refresh in one run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lake import Lake
from larder.operators.checks import run_checks
from larder.operators.profile import table_shape
from larder.plans.dashboards import latest_messages, store_sales
from larder.plans.models import STAGING_DB, store
from larder.plans.raw_layer import RAW_TABLE_OF, build_raw_layer
from larder.plans.reports import STAGED_CHECKS
from larder.plans.sales import REPORTING_DB
from larder.plans.staging import (
    STAGED_CUSTOMERS,
    STAGED_ITEMS,
    STAGED_ORDERS,
    stage_customers,
    stage_items,
    stage_orders,
)


def refresh_warehouse(spark: SparkSession, batch_sources: Mapping[str, str], lake: Lake) -> DataFrame:
    """Land and load all sources, rebuild the staged tables, check them and
    replace the dashboard extract.

    Returns one row per table: its rows at the end, and how many of its declared
    checks fail (NULL where none are declared). A failed check stops nothing.
    """
    build_raw_layer(spark, batch_sources, lake)
    raw = {entity: spark.table(name) for entity, name in RAW_TABLE_OF.items()}
    staged = {
        STAGED_CUSTOMERS: store(stage_customers(raw["customers"]), STAGING_DB, STAGED_CUSTOMERS, lake),
        STAGED_ITEMS: store(stage_items(raw["items"]), STAGING_DB, STAGED_ITEMS, lake),
        STAGED_ORDERS: store(stage_orders(raw["orders"]), STAGING_DB, STAGED_ORDERS, lake),
    }
    orders, items = (latest_messages(staged[name]) for name in (STAGED_ORDERS, STAGED_ITEMS))
    sales = store_sales(orders, items, raw["customers"], raw["products"], raw["stores"])
    extract = {"dashboard_extracts": store(sales, REPORTING_DB, "dashboard_extracts", lake)}
    failed = run_checks(staged, STAGED_CHECKS).groupBy("model").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    shapes = table_shape({RAW_TABLE_OF[entity]: table for entity, table in raw.items()} | staged | extract)
    return shapes.join(failed, shapes["table_name"] == failed["model"], "left").select("table_name", "n_rows", "failed_checks")
