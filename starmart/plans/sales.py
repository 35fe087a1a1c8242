"""Sales reports for the commercial teams.

Most reports start from ``dedup_ventas`` (each distinct sales line once) and
take the distributor from the file's ``distribuidor_K`` folder. Every report
aggregates before it joins wherever the grain allows it, so that joins see one
row per key rather than one per sales line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_lit, days_between, month_start, week_start
from starmart.functions.paths import distributor_from_path, file_date_from_path
from starmart.functions.text import (
    VISIT_WEEKDAYS,
    city_form,
    clean_sku,
    official_province,
    weekday_form,
)
from starmart.operators.ranking import rank_counts, top_k_with_ties
from starmart.operators.stats import lower_median
from starmart.plans.cleaning import dedup_ventas, maestro_latest_snapshot
from starmart.plans.marts import WINDOW_FIRST, WINDOW_LAST
from starmart.schemas import VENTAS
from starmart.session import ensure_checkpoint_dir

MONEY_SUM = "decimal(28,2)"
HISTORY_START = dt.date(2025, 5, 5)
AS_OF = dt.date(2025, 12, 28)
# So many prices, about 100 MB, are sent to every task.
FEW_PRICES = 1_000_000


def _money_sum(c: str):
    return F.sum(c).cast(MONEY_SUM)


def _dedup_with_distributor(ventas: DataFrame) -> DataFrame:
    d = dedup_ventas(ventas)
    return d.withColumn("distribuidor", distributor_from_path(F.col("archivo")))


def _snapshot_places(maestro: DataFrame) -> DataFrame:
    snap = maestro_latest_snapshot(maestro)
    return snap.select("sucursal", "cliente", "distribuidor",
                       official_province(F.col("provincia")).alias("provincia"),
                       "ciudad", "dia_visita", "fecha_alta", "fecha_baja", "deuda_vencida")


def weekly_sales_clean(ventas: DataFrame, maestro: DataFrame) -> DataFrame:
    """Weekly lines, units and revenue by distributor, official province and SKU.

    Each distinct line counts once; distributor and province come from the
    outlet's latest master line (NULL when the outlet is unknown).
    """
    d = (dedup_ventas(ventas).where(F.col("fecha_cierre").isNotNull())
         .select("sucursal", "cliente", week_start(F.col("fecha_cierre")).alias("semana_inicio"),
                 clean_sku(F.col("sku")).alias("sku"), "venta_unidades", "venta_importe"))
    # Sum per outlet first: the join then sees one row per outlet, week and SKU.
    pre = d.groupBy("sucursal", "cliente", "semana_inicio", "sku").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("venta_unidades").alias("_u"),
        F.sum("venta_importe").alias("_m"))
    places = (
        _snapshot_places(maestro).select("sucursal", "cliente", "distribuidor", "provincia"))
    joined = pre.join(places, ["sucursal", "cliente"], "left")
    return joined.groupBy("semana_inicio", "distribuidor", "provincia", "sku").agg(
        F.sum("_n").cast("long").alias("lines"), F.sum("_u").cast("long").alias("unidades"),
        _money_sum("_m").alias("monto"))


def daily_sales_by_distributor(ventas: DataFrame) -> DataFrame:
    """Daily lines, units, revenue and return lines per distributor folder."""
    d = _dedup_with_distributor(ventas).where(F.col("fecha_cierre").isNotNull())
    return d.groupBy("fecha_cierre", "distribuidor").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("venta_unidades").alias("unidades"),
        _money_sum("venta_importe").alias("monto"),
        F.count_if(F.col("venta_unidades") < 0).alias("return_lines"))


def top_products_weekly(ventas: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling SKUs by revenue per ISO week and distributor, ties kept."""
    d = (_dedup_with_distributor(ventas)
         .where(F.col("fecha_cierre").isNotNull() & F.col("sku").isNotNull()
                & F.col("venta_importe").isNotNull())
         .select(week_start(F.col("fecha_cierre")).alias("semana_inicio"), "distribuidor",
                 clean_sku(F.col("sku")).alias("sku"), "venta_importe"))
    monto = d.groupBy("semana_inicio", "distribuidor", "sku").agg(
        _money_sum("venta_importe").alias("monto"))
    top = top_k_with_ties(monto, ["semana_inicio", "distribuidor"], "monto", k,
                          salt_cols=["sku"])
    return top.select("semana_inicio", "distribuidor", "sku", "monto", "rank")


def customer_rfm(ventas: DataFrame, as_of=AS_OF, start=HISTORY_START) -> DataFrame:
    """Recency, frequency and monetary scores (1..5) of every customer up to ``as_of``."""
    d = dedup_ventas(ventas).where(
        F.col("cliente").isNotNull()
        & F.col("fecha_cierre").between(date_lit(start), date_lit(as_of)))
    per = d.groupBy("cliente").agg(
        days_between(date_lit(as_of), F.max("fecha_cierre")).alias("recency_days"),
        F.countDistinct("fecha_cierre").alias("frequency"),
        F.sum(F.coalesce(F.col("venta_importe"), F.lit(0))).cast(MONEY_SUM).alias("monetary"))
    # Read by each ranking below: one row per customer, written once.
    ensure_checkpoint_dir(ventas.sparkSession)
    per = per.checkpoint()
    ranked = rank_counts(per, "frequency", "_f_less")
    ranked = rank_counts(ranked, "monetary", "_m_less", among=per)
    ranked = rank_counts(ranked, "recency_days", "_r_more", descending=True, among=per)
    # Customer count as a scalar subquery: one number, no join.
    n = per.select(F.count(F.lit(1))).scalar()

    def score(less: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(less) / n)).cast("int")

    return ranked.select("cliente", "recency_days", "frequency", "monetary",
                         score("_r_more").alias("r_score"), score("_f_less").alias("f_score"),
                         score("_m_less").alias("m_score"))


def returns_summary(ventas: DataFrame) -> DataFrame:
    """Weekly sale and return lines, returned units and amount, and the return rate."""
    d = (_dedup_with_distributor(ventas)
         .where(F.col("fecha_cierre").isNotNull() & F.col("venta_unidades").isNotNull())
         .withColumn("semana_inicio", week_start(F.col("fecha_cierre"))))
    is_ret = F.col("venta_unidades") < 0
    g = d.groupBy("semana_inicio", "distribuidor").agg(
        F.count_if(F.col("venta_unidades") > 0).alias("sale_lines"),
        F.count_if(is_ret).alias("return_lines"),
        F.coalesce(-F.sum(F.when(is_ret, F.col("venta_unidades"))), F.lit(0))
        .cast("long").alias("return_units"),
        F.coalesce(-F.sum(F.when(is_ret, F.col("venta_importe"))), F.lit(0))
        .cast(MONEY_SUM).alias("return_monto"))
    denom = F.col("sale_lines") + F.col("return_lines")
    return g.withColumn("return_rate", F.when(
        denom > 0, F.col("return_lines").cast("double") / denom.cast("double")))


def _orders(ventas: DataFrame) -> DataFrame:
    """Dedup lines of complete orders: one outlet and customer on one day."""
    return _dedup_with_distributor(ventas).where(
        F.col("sucursal").isNotNull() & F.col("cliente").isNotNull()
        & F.col("fecha_cierre").isNotNull())


def basket_size(ventas: DataFrame) -> DataFrame:
    """Orders, mean lines and value, and lower-median value per distributor and month."""
    orders = _orders(ventas).groupBy("distribuidor", "sucursal", "cliente", "fecha_cierre").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("venta_importe"), F.lit(0))).cast(MONEY_SUM).alias("monto"))
    # Means and medians read the orders several times, so they are written once.
    ensure_checkpoint_dir(ventas.sparkSession)
    orders = orders.select("distribuidor", month_start(F.col("fecha_cierre")).alias("month"), "lines", "monto").checkpoint()
    stats = orders.groupBy("distribuidor", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("lines").cast("double")).alias("avg_lines"),
        F.avg(F.col("monto").cast("double")).alias("avg_monto"))
    med = lower_median(orders, ["distribuidor", "month"], "monto", "median_monto")
    joined = stats.join(med, stats["distribuidor"].eqNullSafe(med["distribuidor"])
                        & (stats["month"] == med["month"]), "left")
    return joined.select(stats["distribuidor"], stats["month"], "orders", "avg_lines",
                         "avg_monto", med["median_monto"].cast(MONEY_SUM).alias("median_monto"))


def product_pairs(ventas: DataFrame, min_support: int = 20) -> DataFrame:
    """SKU pairs bought in the same order, with support, confidence and lift.

    Only SKUs in at least ``min_support`` orders can be in a frequent pair, so
    baskets are cut to those SKUs before pairs are formed; pairs are formed
    inside one order's basket only.
    """
    lines = _dedup_with_distributor(ventas).where(
        F.col("sucursal").isNotNull() & F.col("cliente").isNotNull()
        & F.col("fecha_cierre").isNotNull())
    n_orders = lines.select("sucursal", "cliente", "fecha_cierre").distinct().select(
        F.count(F.lit(1))).scalar()
    baskets = (lines.where(F.col("sku").isNotNull())
               .select("sucursal", "cliente", "fecha_cierre", clean_sku(F.col("sku")).alias("sku"))
               .distinct())
    item_counts = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("_cnt"))
    frequent = item_counts.where(F.col("_cnt") >= min_support)
    kept = baskets.join(frequent.select("sku"), "sku", "left_semi")
    a = kept.select("sucursal", "cliente", "fecha_cierre", F.col("sku").alias("sku_a"))
    b = kept.select("sucursal", "cliente", "fecha_cierre", F.col("sku").alias("sku_b"))
    pairs = (a.join(b, ["sucursal", "cliente", "fecha_cierre"])
             .where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("support"))
             .where(F.col("support") >= min_support))
    fa = frequent.select(F.col("sku").alias("sku_a"), F.col("_cnt").alias("_ca"))
    fb = frequent.select(F.col("sku").alias("sku_b"), F.col("_cnt").alias("_cb"))
    out = pairs.join(fa, "sku_a").join(fb, "sku_b")
    sup = F.col("support").cast("double")
    return out.select(
        "sku_a", "sku_b", "support",
        (sup / F.col("_ca")).alias("confidence_ab"),
        (sup / F.col("_cb")).alias("confidence_ba"),
        (sup * n_orders / (F.col("_ca").cast("double") * F.col("_cb"))).alias("lift"))


def inactive_customers(ventas: DataFrame, maestro: DataFrame, as_of=AS_OF,
                       quiet_days: int = 55) -> DataFrame:
    """Open outlets that bought before but not from ``as_of - quiet_days`` to ``as_of``."""
    last = (ventas.where(F.col("fecha_cierre") <= date_lit(as_of))
            .groupBy("sucursal", "cliente").agg(F.max("fecha_cierre").alias("last_sale")))
    cand = (maestro_latest_snapshot(maestro).where(F.col("fecha_baja").isNull())
            .select("sucursal", "cliente", "distribuidor", "deuda_vencida"))
    joined = cand.join(last, ["sucursal", "cliente"], "inner").where(
        F.col("last_sale") < F.date_sub(date_lit(as_of), quiet_days))
    return joined.select("sucursal", "cliente", "distribuidor", "last_sale",
                         days_between(date_lit(as_of), F.col("last_sale")).alias("days_inactive"),
                         "deuda_vencida")


def revenue_anomaly_days(ventas: DataFrame, weeks: int = 8, min_history: int = 4,
                         threshold: float = 4.0) -> DataFrame:
    """Days whose revenue departs from the same weekday of the previous weeks.

    The history of a day has at most ``weeks`` values, so it is gathered with a
    bounded self-join on (distributor, date - 7k) and summarised with array
    functions.
    """
    daily = daily_sales_by_distributor(ventas).where(F.col("monto").isNotNull()).select(
        "fecha_cierre", "distribuidor", "monto")
    lags = daily.select(
        "distribuidor", F.col("fecha_cierre").alias("_hist_day"), F.col("monto").alias("_hm"),
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_k"))
    lags = lags.withColumn("fecha_cierre", F.date_add(F.col("_hist_day"), F.col("_k") * 7))
    hist = lags.groupBy("fecha_cierre", "distribuidor").agg(
        F.array_sort(F.collect_list("_hm")).alias("_h"))
    j = daily.join(hist, ["fecha_cierre", "distribuidor"]).where(F.size("_h") >= min_history)
    mid = F.floor((F.size("_h") - 1) / 2) + 1
    j = j.withColumn("baseline", F.element_at("_h", mid.cast("int")))
    devs = F.array_sort(F.transform("_h", lambda x: F.abs(x - F.col("baseline"))))
    j = j.withColumn("mad", F.element_at(devs, mid.cast("int")))
    flagged = j.where((F.col("mad") > 0)
                      & (F.abs(F.col("monto") - F.col("baseline")) > threshold * F.col("mad")))
    return flagged.select(
        "fecha_cierre", "distribuidor", F.col("monto").cast(MONEY_SUM).alias("monto"),
        F.col("baseline").cast(MONEY_SUM).alias("baseline"),
        F.col("mad").cast(MONEY_SUM).alias("mad"),
        F.when(F.col("monto") > F.col("baseline"), "high").otherwise("low").alias("direction"))


def _weekly_customer_rows(ventas: DataFrame) -> DataFrame:
    return (ventas.where(F.col("cliente").isNotNull() & F.col("fecha_cierre").isNotNull())
            .select(week_start(F.col("fecha_cierre")).alias("semana_inicio"),
                    distributor_from_path(F.col("archivo")).alias("distribuidor"), "cliente"))


def active_customers_weekly(ventas: DataFrame) -> DataFrame:
    """Exact distinct customers and lines per ISO week and distributor folder."""
    rows = _weekly_customer_rows(ventas)
    # Count lines per customer first; the distinct count is then a plain count.
    per = rows.groupBy("semana_inicio", "distribuidor", "cliente").agg(
        F.count(F.lit(1)).alias("_n"))
    return per.groupBy("semana_inicio", "distribuidor").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_n").cast("long").alias("lines"))


def approx_active_customers_weekly(ventas: DataFrame, exact_below: int = 1000,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per week and distributor, exact for small groups.

    A HyperLogLog++ sketch (partial aggregation, fixed memory per group) gives
    the estimate; groups whose estimate is under ``exact_below`` are recounted
    exactly, which is cheap because they are small by construction.
    """
    rows = _weekly_customer_rows(ventas)
    est = rows.groupBy("semana_inicio", "distribuidor").agg(
        F.approx_count_distinct("cliente", rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("semana_inicio", "distribuidor")
    keys = ["semana_inicio", "distribuidor"]
    small_rows = rows.join(small, keys, "left_semi")
    exact = small_rows.groupBy(*keys).agg(F.countDistinct("cliente").alias("_exact"))
    joined = est.join(exact, keys, "left")
    return joined.select(*keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("long")
                         .alias("customers_approx"))


def approx_sales_quantiles(ventas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of positive line amounts per distributor.

    ``percentile_approx`` keeps a fixed-size summary per group and returns
    values that occur in the data, with rank error at most 1/accuracy.
    """
    d = _dedup_with_distributor(ventas).where(F.col("venta_importe") > 0)
    q = d.groupBy("distribuidor").agg(F.percentile_approx(
        "venta_importe", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("distribuidor", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                      for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_skus(ventas: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs on at least ``min_share`` of sales lines, with their line counts.

    Counting per SKU is a partial aggregation over a catalogue-sized key, so the
    counts are exact at no more cost than a sketch; the result meets any
    approximate tolerance.
    """
    rows = ventas.where(F.col("sku").isNotNull()).select(clean_sku(F.col("sku")).alias("sku"))
    counts = rows.groupBy("sku").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.select(F.sum("est_lines")).scalar()
    return (counts.where(F.col("est_lines") >= F.lit(min_share) * total)
            .select("sku", F.col("est_lines").cast("long").alias("est_lines")))


def sample_sales_audit(ventas: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of deduplicated lines.

    Each row's fate is a hash of its own key and the seed, so it does not depend
    on partitioning or on the other rows.
    """
    d = dedup_ventas(ventas)
    key = [F.col(c) for c in ["archivo", *VENTAS.column_names]]
    h = F.xxhash64(F.lit(seed), *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in key])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return d.where(u < fraction)


def new_customer_cohorts(ventas: DataFrame, start=HISTORY_START, last=AS_OF,
                         last_week=dt.date(2025, 12, 22)) -> DataFrame:
    """Weekly retention of customers grouped by the week of their first purchase."""
    rows = ventas.where(F.col("cliente").isNotNull()
                        & F.col("fecha_cierre").between(date_lit(start), date_lit(last)))
    weeks = rows.select("cliente", week_start(F.col("fecha_cierre")).alias("_w")).distinct()
    cohort = weeks.groupBy("cliente").agg(F.min("_w").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohort, "cliente")
              .withColumn("weeks_since", (F.datediff("_w", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active")))
    grid = sizes.select("cohort_week", "cohort_size", F.explode(F.sequence(
        F.lit(0), (F.datediff(date_lit(last_week), "cohort_week") / 7).cast("int")))
        .alias("weeks_since"))
    out = grid.join(active, ["cohort_week", "weeks_since"], "left")
    return out.select(
        "cohort_week", F.col("weeks_since").cast("int"), "cohort_size",
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
        (F.coalesce(F.col("active"), F.lit(0)) / F.col("cohort_size")).cast("double")
        .alias("retention"))


def visit_day_compliance(ventas: DataFrame, maestro: DataFrame) -> DataFrame:
    """Share of an outlet's sale days that fall on its sales rep's visit weekday."""
    days = (dedup_ventas(ventas).where(F.col("fecha_cierre").isNotNull())
            .select("sucursal", "cliente", "fecha_cierre").distinct())
    weekday_no = F.create_map(*[x for i, name in enumerate(VISIT_WEEKDAYS)
                                for x in (F.lit(name), F.lit(i + 2))])
    visits = (maestro_latest_snapshot(maestro)
              .select("sucursal", "cliente", weekday_form(F.col("dia_visita")).alias("dia_visita"))
              .where(F.col("dia_visita").isin(VISIT_WEEKDAYS))
              .withColumn("_dow", F.element_at(weekday_no, F.col("dia_visita"))))
    joined = days.join(visits, ["sucursal", "cliente"])
    g = joined.groupBy("sucursal", "cliente", "dia_visita").agg(
        F.count(F.lit(1)).alias("sale_days"),
        F.count_if(F.dayofweek("fecha_cierre") == F.col("_dow")).alias("on_visit_days"))
    return g.withColumn("share", F.col("on_visit_days") / F.col("sale_days"))


def _priced(ventas: DataFrame) -> DataFrame:
    """Sales lines with units, amount, SKU and date, and their price: (clean_sku, month, unit_price)."""
    return (ventas.where((F.col("venta_unidades") > 0) & (F.col("venta_importe") > 0)
                         & F.col("sku").isNotNull() & F.col("fecha_cierre").isNotNull())
            .withColumns({"clean_sku": clean_sku(F.col("sku")), "month": month_start(F.col("fecha_cierre")),
                          "unit_price": F.col("venta_importe").cast("double") / F.col("venta_unidades").cast("double")}))


def _price_counts(ventas: DataFrame) -> DataFrame:
    """How many lines without repeats have each price: (sku, month, unit_price, lines), written once for several readers."""
    ensure_checkpoint_dir(ventas.sparkSession)
    return (_priced(dedup_ventas(ventas)).groupBy(F.col("clean_sku").alias("sku"), "month", "unit_price")
            .agg(F.count(F.lit(1)).alias("lines")).checkpoint())


def price_anomalies(ventas: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Lines whose unit price is far from the SKU's usual price that month (median and MAD)."""
    keys = ["sku", "month"]
    prices = _price_counts(ventas)
    med = lower_median(prices, keys, "unit_price", "median_price", times="lines").checkpoint()
    deviation = F.abs(F.col("unit_price") - F.col("median_price"))
    mad = lower_median(prices.join(med, keys), keys, deviation, "mad", times="lines")
    far = (prices.join(med.join(mad, keys), keys).where((F.col("mad") > 0) & (deviation > threshold * F.col("mad")))
           .select(F.col("sku").alias("clean_sku"), "month", "unit_price", "median_price", "mad").checkpoint())
    if far.count() <= FEW_PRICES:
        far = F.broadcast(far)
    # Only lines with such a price are looked at again.
    price = ["clean_sku", "month", "unit_price"]
    lines = dedup_ventas(_priced(ventas).join(far, price, "left_semi"))
    return _priced(lines).join(far, price).select(
        "archivo", "sucursal", "cliente", "fecha_cierre", F.col("clean_sku").alias("sku"), "venta_unidades",
        "venta_importe", "unit_price", "median_price", "mad")


def _weekly_revenue(ventas: DataFrame) -> DataFrame:
    d = (_dedup_with_distributor(ventas)
         .where(F.col("fecha_cierre").isNotNull() & F.col("venta_importe").isNotNull()))
    return d.groupBy("distribuidor", week_start(F.col("fecha_cierre")).alias("semana_inicio")).agg(
        _money_sum("venta_importe").alias("monto"))


def wow_growth(ventas: DataFrame) -> DataFrame:
    """Week-over-week revenue growth per distributor."""
    w = _weekly_revenue(ventas).alias("cur")
    prev = _weekly_revenue(ventas).select(
        F.col("distribuidor").alias("_pd"),
        F.date_add("semana_inicio", 7).alias("_pw"), F.col("monto").alias("prev_monto"))
    j = w.join(prev, F.col("cur.distribuidor").eqNullSafe(F.col("_pd"))
               & (F.col("cur.semana_inicio") == F.col("_pw")), "left")
    growth = F.when(F.col("prev_monto") != 0,
                    F.col("monto").cast("double") / F.col("prev_monto").cast("double") - 1)
    return j.select("distribuidor", "semana_inicio", "monto", "prev_monto",
                    growth.alias("growth"))


def month_to_date_revenue(ventas: DataFrame) -> DataFrame:
    """Running month-to-date revenue per distributor for each day with sales."""
    daily = daily_sales_by_distributor(ventas).where(F.col("monto").isNotNull())
    w = (Window.partitionBy("distribuidor", month_start(F.col("fecha_cierre")))
         .orderBy("fecha_cierre").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("fecha_cierre", "distribuidor", F.col("monto").alias("monto_dia"),
                        F.sum("monto").over(w).cast("decimal(38,2)").alias("monto_mtd"))


def _window_sales_with_place(ventas: DataFrame, maestro: DataFrame, first, last) -> DataFrame:
    d = dedup_ventas(ventas).where(
        F.col("fecha_cierre").between(date_lit(first), date_lit(last)))
    pre = d.groupBy("sucursal", "cliente").agg(
        F.sum("venta_importe").alias("_m"), F.count(F.lit(1)).alias("_n"),
        F.count("venta_importe").alias("_nn"))
    return pre.join(_snapshot_places(maestro), ["sucursal", "cliente"])


def revenue_rollup(ventas: DataFrame, maestro: DataFrame, first=WINDOW_FIRST,
                   last=WINDOW_LAST) -> DataFrame:
    """Window revenue rolled up city -> province -> distributor -> grand total."""
    j = _window_sales_with_place(ventas, maestro, first, last).select(
        "distribuidor", "provincia", city_form(F.col("ciudad")).alias("ciudad"), "_m", "_n")
    r = j.rollup("distribuidor", "provincia", "ciudad").agg(
        _money_sum("_m").alias("monto"), F.sum("_n").cast("long").alias("lines"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "ciudad").when(F.col("_g") == 1, "provincia")
             .when(F.col("_g") == 3, "distribuidor").otherwise("total"))
    return r.select(level.alias("level"), "distribuidor", "provincia", "ciudad", "monto", "lines")


WEEKDAY_COLUMNS = ["lun", "mar", "mie", "jue", "vie", "sab", "dom"]


def weekday_units_pivot(ventas: DataFrame) -> DataFrame:
    """Units per distributor, one column per weekday, Monday first."""
    d = (_dedup_with_distributor(ventas)
         .where(F.col("fecha_cierre").isNotNull() & F.col("venta_unidades").isNotNull())
         .withColumn("_iso", F.pmod(F.dayofweek("fecha_cierre") + 5, 7)))
    aggs = [F.coalesce(F.sum(F.when(F.col("_iso") == i, F.col("venta_unidades"))), F.lit(0))
            .cast("long").alias(name) for i, name in enumerate(WEEKDAY_COLUMNS)]
    return d.groupBy("distribuidor").agg(*aggs)


def abc_classification(ventas: DataFrame, a_share: float = 0.80,
                       b_share: float = 0.95) -> DataFrame:
    """Class each SKU A, B or C per distributor by cumulative share of revenue."""
    d = (_dedup_with_distributor(ventas)
         .where(F.col("sku").isNotNull() & F.col("venta_importe").isNotNull())
         .select("distribuidor", clean_sku(F.col("sku")).alias("sku"), "venta_importe"))
    m = d.groupBy("distribuidor", "sku").agg(_money_sum("venta_importe").alias("monto")).where(
        F.col("monto") > 0)
    order = Window.partitionBy("distribuidor").orderBy(F.col("monto").desc(), F.col("sku").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("monto").over(Window.partitionBy("distribuidor")).cast("double")
    cum = F.sum("monto").over(running).cast("double")
    s = m.select("distribuidor", "sku", "monto", (cum / total).alias("cum_share"),
                 ((cum - F.col("monto").cast("double")) / total).alias("_prior"))
    cls = F.when(F.col("_prior") < a_share, "A").when(F.col("_prior") < b_share, "B").otherwise("C")
    return s.select("distribuidor", "sku", "monto", "cum_share", cls.alias("class"))


def market_share_by_province(ventas: DataFrame, maestro: DataFrame) -> DataFrame:
    """Each distributor's share of revenue in each official province."""
    d = dedup_ventas(ventas).groupBy("sucursal", "cliente").agg(F.sum("venta_importe").alias("_m"))
    places = (_snapshot_places(maestro)
              .where(F.col("provincia").isNotNull() & F.col("distribuidor").isNotNull())
              .select("sucursal", "cliente", "provincia", "distribuidor"))
    j = d.join(places, ["sucursal", "cliente"])
    g = j.groupBy("provincia", "distribuidor").agg(_money_sum("_m").alias("monto"))
    tot = F.sum("monto").over(Window.partitionBy("provincia"))
    return g.select("provincia", "distribuidor", "monto",
                    F.when(tot != 0, F.col("monto").cast("double") / tot.cast("double"))
                    .alias("share"))


def top_outlets_by_province(ventas: DataFrame, maestro: DataFrame, k: int = 5,
                            first=WINDOW_FIRST, last=WINDOW_LAST) -> DataFrame:
    """The k highest-revenue outlets of each official province in the window, ties kept."""
    d = dedup_ventas(ventas).where(
        F.col("fecha_cierre").between(date_lit(first), date_lit(last))
        & F.col("venta_importe").isNotNull())
    pre = d.groupBy("sucursal", "cliente").agg(F.sum("venta_importe").alias("_m"))
    places = (_snapshot_places(maestro).where(F.col("provincia").isNotNull())
              .select("sucursal", "cliente", "provincia"))
    j = pre.join(places, ["sucursal", "cliente"])
    m = j.select("provincia", "sucursal", "cliente", F.col("_m").cast(MONEY_SUM).alias("monto"))
    top = top_k_with_ties(m, ["provincia"], "monto", k, salt_cols=["sucursal", "cliente"])
    return top.select("provincia", "sucursal", "cliente", "monto", "rank")


def price_index_monthly(ventas: DataFrame, first=dt.date(2025, 5, 1),
                        last=dt.date(2025, 12, 31)) -> DataFrame:
    """Monthly lower-median unit price per SKU and its index against the first month."""
    prices = _price_counts(ventas.where(F.col("fecha_cierre").between(date_lit(first), date_lit(last))))
    keys = ["sku", "month"]
    med = lower_median(prices, keys, "unit_price", "median_price", times="lines")
    lines = prices.groupBy(*keys).agg(F.sum("lines").alias("lines"))
    m = med.join(lines, keys)
    base = m.where(F.col("month") == date_lit(first)).select(
        "sku", F.col("median_price").alias("_base"))
    j = m.join(base, "sku", "left")
    return j.select("sku", "month", "median_price", "lines",
                    (F.lit(100.0) * F.col("median_price") / F.col("_base")).alias("price_index"))


def rolling_units_4w(ventas: DataFrame) -> DataFrame:
    """Weekly units and four-week rolling units per distributor and SKU."""
    d = (_dedup_with_distributor(ventas)
         .where(F.col("fecha_cierre").isNotNull() & F.col("sku").isNotNull()
                & F.col("venta_unidades").isNotNull()))
    w = d.groupBy("distribuidor", clean_sku(F.col("sku")).alias("sku"),
                  week_start(F.col("fecha_cierre")).alias("semana_inicio")).agg(
        F.sum("venta_unidades").cast("long").alias("units"))
    day_no = F.datediff(F.col("semana_inicio"), F.lit(dt.date(1970, 1, 5)))
    frame = (Window.partitionBy("distribuidor", "sku").orderBy(day_no).rangeBetween(-21, 0))
    return w.select("distribuidor", "sku", "semana_inicio", "units",
                    F.sum("units").over(frame).cast("long").alias("units_4w"))


def late_restatement(ventas: DataFrame, first_report_days: int = 7) -> DataFrame:
    """How much each week's revenue changed after it was first reported."""
    rows = (ventas.where(F.col("fecha_cierre").isNotNull())
            .select(week_start(F.col("fecha_cierre")).alias("semana_inicio"),
                    distributor_from_path(F.col("archivo")).alias("distribuidor"),
                    file_date_from_path(F.col("archivo"), VENTAS.prefix).alias("_fd"),
                    "venta_importe"))
    in_first = F.col("_fd") <= F.date_add(F.col("semana_inicio"), first_report_days)
    g = rows.groupBy("semana_inicio", "distribuidor").agg(
        F.coalesce(F.sum(F.when(in_first, F.col("venta_importe"))), F.lit(0))
        .cast(MONEY_SUM).alias("first_monto"),
        F.coalesce(F.sum("venta_importe"), F.lit(0)).cast(MONEY_SUM).alias("final_monto"),
        (F.count(F.lit(1)) - F.count_if(in_first)).alias("late_lines"))
    return g.select("semana_inicio", "distribuidor", "first_monto", "final_monto",
                    (F.col("final_monto") - F.col("first_monto")).cast("decimal(29,2)")
                    .alias("restated"), "late_lines")


def sales_outside_account_life(ventas: DataFrame, maestro: DataFrame) -> DataFrame:
    """Sales dated before the account opened or after it closed, per distributor."""
    pre = ventas.groupBy("sucursal", "cliente", "fecha_cierre").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("venta_importe").alias("_m"))
    snap = maestro_latest_snapshot(maestro).select(
        "sucursal", "cliente", "distribuidor", "fecha_alta", "fecha_baja")
    j = pre.join(snap, ["sucursal", "cliente"])
    reason = (F.when(F.col("fecha_cierre") > F.col("fecha_baja"), "after_baja")
              .when(F.col("fecha_cierre") < F.col("fecha_alta"), "before_alta"))
    j = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return j.groupBy("distribuidor", "reason").agg(
        F.sum("_n").cast("long").alias("lines"), _money_sum("_m").alias("monto"))


def executive_summary(ventas: DataFrame, maestro: DataFrame, stock: DataFrame,
                      first=WINDOW_FIRST, last=WINDOW_LAST,
                      stock_day=dt.date(2025, 11, 16)) -> DataFrame:
    """One line per distributor: window revenue, units, customers, debt and stock on hand."""
    keys = (ventas.select(distributor_from_path(F.col("archivo")).alias("distribuidor"))
            .union(stock.select(distributor_from_path(F.col("archivo")).alias("distribuidor")))
            .union(maestro_latest_snapshot(maestro).select("distribuidor"))
            .where(F.col("distribuidor").isNotNull()).distinct())
    sales = (_dedup_with_distributor(ventas)
             .where(F.col("fecha_cierre").between(date_lit(first), date_lit(last)))
             .groupBy("distribuidor").agg(
                 F.sum(F.coalesce(F.col("venta_importe"), F.lit(0))).alias("monto"),
                 F.sum(F.coalesce(F.col("venta_unidades"), F.lit(0))).alias("unidades"),
                 F.countDistinct("cliente").alias("customers")))
    debt = (maestro_latest_snapshot(maestro).groupBy("distribuidor").agg(
        F.sum(F.when(F.col("deuda_vencida") > 0, F.col("deuda_vencida"))).alias("total_deuda")))
    on_hand = (stock.where(F.col("fecha_cierre") == date_lit(stock_day))
               .select(distributor_from_path(F.col("archivo")).alias("distribuidor"),
                       "sucursal", "sku", "stock").distinct()
               .groupBy("distribuidor").agg(
                   F.sum(F.coalesce(F.col("stock"), F.lit(0))).alias("stock_units")))
    j = keys.join(sales, "distribuidor", "left").join(debt, "distribuidor", "left").join(
        on_hand, "distribuidor", "left")
    zero = F.lit(0)
    return j.select(
        "distribuidor",
        F.coalesce(F.col("monto"), zero).cast(MONEY_SUM).alias("monto"),
        F.coalesce(F.col("unidades"), zero).cast("long").alias("unidades"),
        F.coalesce(F.col("customers"), zero).cast("long").alias("customers"),
        F.coalesce(F.col("total_deuda"), zero).cast(MONEY_SUM).alias("total_deuda"),
        F.coalesce(F.col("stock_units"), zero).cast("long").alias("stock_units"))
