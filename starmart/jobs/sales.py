"""Sales report jobs: read the feed tables under ``root`` and return the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import sales as S
from starmart.sources import tables


def weekly_sales_clean(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue and units by distributor, official province and SKU."""
    return S.weekly_sales_clean(tables.ventas(spark, root), tables.maestro(spark, root))


def daily_sales_by_distributor(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines, units, revenue and returns per distributor."""
    return S.daily_sales_by_distributor(tables.ventas(spark, root))


def top_products_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling SKUs per ISO week and distributor, ties kept."""
    return S.top_products_weekly(tables.ventas(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores of every customer."""
    return S.customer_rfm(tables.ventas(spark, root))


def returns_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly returns per distributor and the return rate."""
    return S.returns_summary(tables.ventas(spark, root))


def basket_size(spark: SparkSession, root: str) -> DataFrame:
    """Average order size and value per distributor and month."""
    return S.basket_size(tables.ventas(spark, root))


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """SKU pairs bought together, with support, confidence and lift."""
    return S.product_pairs(tables.ventas(spark, root))


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Open outlets that stopped buying in the last eight weeks."""
    return S.inactive_customers(tables.ventas(spark, root), tables.maestro(spark, root))


def revenue_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose revenue departs from the same weekday of recent weeks."""
    return S.revenue_anomaly_days(tables.ventas(spark, root))


def active_customers_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers per ISO week and distributor."""
    return S.active_customers_weekly(tables.ventas(spark, root))


def approx_active_customers_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per ISO week and distributor."""
    return S.approx_active_customers_weekly(tables.ventas(spark, root))


def approx_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of line amounts per distributor."""
    return S.approx_sales_quantiles(tables.ventas(spark, root))


def approx_top_skus(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter SKUs on at least 1% of sales lines."""
    return S.approx_top_skus(tables.ventas(spark, root))


def sample_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 1% sample of deduplicated sales lines."""
    return S.sample_sales_audit(tables.ventas(spark, root))


def new_customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of customers by week of first purchase."""
    return S.new_customer_cohorts(tables.ventas(spark, root))


def visit_day_compliance(spark: SparkSession, root: str) -> DataFrame:
    """How often each outlet buys on its visit weekday."""
    return S.visit_day_compliance(tables.ventas(spark, root), tables.maestro(spark, root))


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose unit price is far from the SKU's monthly median."""
    return S.price_anomalies(tables.ventas(spark, root))


def wow_growth(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week revenue growth per distributor."""
    return S.wow_growth(tables.ventas(spark, root))


def month_to_date_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running month-to-date revenue per distributor."""
    return S.month_to_date_revenue(tables.ventas(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Window revenue rolled up city, province, distributor, total."""
    return S.revenue_rollup(tables.ventas(spark, root), tables.maestro(spark, root))


def weekday_units_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Units per distributor, one column per weekday."""
    return S.weekday_units_pivot(tables.ventas(spark, root))


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    """A/B/C class of each SKU per distributor by revenue share."""
    return S.abc_classification(tables.ventas(spark, root))


def market_share_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Each distributor's revenue share per official province."""
    return S.market_share_by_province(tables.ventas(spark, root), tables.maestro(spark, root))


def top_outlets_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Five highest-revenue outlets per official province."""
    return S.top_outlets_by_province(tables.ventas(spark, root), tables.maestro(spark, root))


def price_index_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly median unit price per SKU and its index to May."""
    return S.price_index_monthly(tables.ventas(spark, root))


def rolling_units_4w(spark: SparkSession, root: str) -> DataFrame:
    """Four-week rolling units per distributor and SKU."""
    return S.rolling_units_4w(tables.ventas(spark, root))


def late_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How much each week's revenue changed after first report."""
    return S.late_restatement(tables.ventas(spark, root))


def sales_outside_account_life(spark: SparkSession, root: str) -> DataFrame:
    """Sales dated outside the customer's account life."""
    return S.sales_outside_account_life(tables.ventas(spark, root), tables.maestro(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per distributor for the executive dashboard."""
    return S.executive_summary(tables.ventas(spark, root), tables.maestro(spark, root), tables.stock(spark, root))
