"""Planning models: delivery zones, weekly demand forecast, churn risk.

All three run as Spark jobs over the whole tables: k-means is a loop of
joins and aggregations over every distributor at once, the forecast is a
windowed aggregate over a zero-filled weekly grid, and churn risk is a
logistic regression trained with Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.checks import coordinate_status
from starmart.functions.dates import date_lit, week_start
from starmart.functions.text import clean_sku
from starmart.operators.ranking import top_k_with_ties
from starmart.plans.cleaning import dedup_ventas, maestro_latest_snapshot, with_folder_distributor
from starmart.session import ensure_checkpoint_dir

EARTH_KM = 6371.0


def _haversine_km(lat1, lon1, lat2, lon2):
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.sin(dlat / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlon / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(a))


def outlet_locations(maestro: DataFrame) -> DataFrame:
    """One usable location per outlet of the latest master data; swapped pairs are fixed."""
    snap = maestro_latest_snapshot(maestro).where(F.col("distribuidor").isNotNull())
    lat, lon = F.col("coordenada_latitud"), F.col("coordenada_longitud")
    status = coordinate_status(lat, lon)
    fixed = snap.select(
        "sucursal", "distribuidor",
        F.when(status == "swapped", lon).otherwise(lat).alias("lat"),
        F.when(status == "swapped", lat).otherwise(lon).alias("lon"),
        status.alias("_s")).where(F.col("_s").isin("ok", "swapped"))
    # An outlet code sent by several customers keeps one location: the smallest.
    return fixed.groupBy("distribuidor", "sucursal").agg(
        F.min(F.struct("lat", "lon")).alias("p")).select(
        "distribuidor", "sucursal", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))


def route_zones(maestro: DataFrame, zones: int = 8, iterations: int = 15) -> DataFrame:
    """Cluster each distributor's outlets into ``zones`` delivery zones (k-means, all at once).

    Seeds are the ``zones`` outlets with the smallest hash per distributor
    (repeatable). Each iteration joins outlets to their distributor's
    centroids (at most ``zones`` per outlet), keeps the nearest and averages;
    the loop stops early when no centroid moves. Lineage is cut with a
    reliable checkpoint per iteration.
    """
    ensure_checkpoint_dir(maestro.sparkSession)
    pts = outlet_locations(maestro).checkpoint(eager=True)
    seeds = top_k_with_ties(pts.withColumn("_h", -F.xxhash64("sucursal")), ["distribuidor"],
                            "_h", zones, "_r", ["sucursal"])
    cents = seeds.select("distribuidor", F.row_number().over(
        Window.partitionBy("distribuidor").orderBy("_h", "sucursal")).alias("zone"),
        F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")).where(F.col("zone") <= zones)
    cents = cents.checkpoint(eager=True)

    def assign(c: DataFrame) -> DataFrame:
        d = _haversine_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
        # At most ``zones`` centroids per distributor: a bounded broadcast.
        j = pts.join(F.broadcast(c), "distribuidor").withColumn("_d", d)
        best = j.groupBy("distribuidor", "sucursal", "lat", "lon").agg(
            F.min(F.struct("_d", "zone")).alias("b"))
        return best.select("distribuidor", "sucursal", "lat", "lon",
                           F.col("b.zone").alias("zone"), F.col("b._d").alias("distance_km"))

    for _ in range(iterations):
        assigned = assign(cents)
        moved = assigned.groupBy("distribuidor", "zone").agg(
            F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon")).checkpoint(eager=True)
        shift = (moved.join(cents.select("distribuidor", "zone", F.col("c_lat").alias("o_lat"),
                                         F.col("c_lon").alias("o_lon")), ["distribuidor", "zone"])
                 .where((F.abs(F.col("c_lat") - F.col("o_lat")) > 1e-9)
                        | (F.abs(F.col("c_lon") - F.col("o_lon")) > 1e-9)).limit(1).count())
        cents = moved
        if shift == 0:
            break
    final = assign(cents).join(cents, ["distribuidor", "zone"])
    return final.select("distribuidor", "sucursal", "zone", "lat", "lon",
                        F.col("c_lat").alias("zone_lat"), F.col("c_lon").alias("zone_lon"),
                        "distance_km")


TRAIN_FIRST = dt.date(2025, 5, 5)
TRAIN_LAST = dt.date(2025, 11, 24)


def weekly_units(ventas: DataFrame) -> DataFrame:
    """Units per distributor, SKU and week (Monday), from deduplicated lines."""
    d = with_folder_distributor(dedup_ventas(ventas)).where(
        F.col("fecha_cierre").isNotNull() & F.col("sku").isNotNull()
        & F.col("venta_unidades").isNotNull())
    return d.groupBy("distribuidor", clean_sku(F.col("sku")).alias("sku"),
                     week_start(F.col("fecha_cierre")).alias("semana_inicio")).agg(
        F.sum("venta_unidades").cast("double").alias("units"))


def demand_forecast_weekly(ventas: DataFrame, train_first=TRAIN_FIRST, train_last=TRAIN_LAST,
                           horizon: int = 4, lookback: int = 12) -> DataFrame:
    """Forecast weekly units for the ``horizon`` weeks after the training weeks.

    Every (distributor, SKU) with units in a training week gets the median of
    its last ``lookback`` training weeks, weeks without sales counting as 0
    (negative medians become 0). Demand per SKU and distributor is
    intermittent, and the median of a zero-filled window minimises absolute
    error where repeating the last week or a mean over-forecasts. Each pair's
    window has exactly ``lookback`` values, so the median is a bounded
    per-group aggregate.
    """
    w = weekly_units(ventas).where(
        F.col("semana_inicio").between(date_lit(train_first), date_lit(train_last)))
    pairs = w.select("distribuidor", "sku").distinct()
    grid = pairs.select("distribuidor", "sku", F.explode(F.sequence(
        F.lit(0), F.lit(lookback - 1))).alias("_k")).withColumn(
        "semana_inicio", F.date_sub(date_lit(train_last), F.col("_k") * 7))
    filled = grid.join(w, ["distribuidor", "sku", "semana_inicio"], "left").fillna(0.0, ["units"])
    med = filled.groupBy("distribuidor", "sku").agg(
        F.greatest(F.percentile("units", 0.5), F.lit(0.0)).alias("_f"))
    weeks = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")
    return med.select("distribuidor", "sku", "_f", weeks).select(
        "distribuidor", "sku",
        F.date_add(date_lit(train_last), F.col("_h") * 7).alias("semana_inicio"),
        F.col("_f").cast("double").alias("forecast_units"))


def forecast_error(forecast: DataFrame, ventas: DataFrame) -> float:
    """Weighted absolute error: sum |forecast - actual| / sum actual over the forecast rows."""
    actual = weekly_units(ventas)
    j = forecast.join(actual, ["distribuidor", "sku", "semana_inicio"], "left").select(
        F.abs(F.col("forecast_units") - F.coalesce(F.col("units"), F.lit(0.0))).alias("e"),
        F.coalesce(F.col("units"), F.lit(0.0)).alias("a"))
    r = j.agg(F.sum("e").alias("e"), F.sum("a").alias("a")).first()
    return float(r["e"]) / float(r["a"]) if r["a"] else float("inf")


def last_week_forecast(ventas: DataFrame, train_first=TRAIN_FIRST, train_last=TRAIN_LAST,
                       horizon: int = 4) -> DataFrame:
    """Naive benchmark: each pair's units of the last training week, repeated."""
    w = weekly_units(ventas).where(
        F.col("semana_inicio").between(date_lit(train_first), date_lit(train_last)))
    pairs = w.select("distribuidor", "sku").distinct()
    last = w.where(F.col("semana_inicio") == date_lit(train_last)).select(
        "distribuidor", "sku", F.col("units").alias("_f"))
    base = pairs.join(last, ["distribuidor", "sku"], "left").fillna(0.0, ["_f"])
    weeks = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k")
    return base.select("distribuidor", "sku", "_f", weeks).select(
        "distribuidor", "sku",
        F.date_add(date_lit(train_last), F.col("_k") * 7).alias("semana_inicio"),
        F.col("_f").alias("forecast_units"))


CHURN_AS_OF = dt.date(2025, 12, 28)
CHURN_FEATURES = ["recency_days", "active_weeks_4", "active_weeks_12", "units_4", "units_12",
                  "monto_12", "trend", "deuda", "has_debt", "tenure_days"]


def churn_features(ventas: DataFrame, maestro: DataFrame, as_of=CHURN_AS_OF,
                   history_start=TRAIN_FIRST) -> DataFrame:
    """Buying and debt features of every outlet at a reference date.

    The reference date is the closing date for closed accounts (what their
    buying looked like when they left) and ``as_of`` for open ones.
    ``label`` is 1 for accounts closed inside the sales history.
    """
    snap = maestro_latest_snapshot(maestro)
    closed_in_history = (F.col("fecha_baja").isNotNull()
                         & (F.col("fecha_baja") > F.date_add(date_lit(history_start), 56))
                         & (F.col("fecha_baja") <= date_lit(as_of)))
    acct = snap.where(F.col("fecha_baja").isNull() | closed_in_history).select(
        "sucursal", "cliente", "distribuidor", "fecha_alta", "deuda_vencida",
        F.when(closed_in_history, F.col("fecha_baja")).otherwise(date_lit(as_of)).alias("ref"),
        closed_in_history.cast("int").alias("label"))
    days = (dedup_ventas(ventas).where(F.col("fecha_cierre").isNotNull())
            .groupBy("sucursal", "cliente", "fecha_cierre").agg(
                F.sum("venta_unidades").alias("u"), F.sum("venta_importe").alias("m")))
    # The date belongs to the join: an account whose only sales came later keeps its row.
    a, d = acct.alias("a"), days.alias("d")
    j = a.join(d, (F.col("a.sucursal") == F.col("d.sucursal")) & (F.col("a.cliente") == F.col("d.cliente"))
               & (F.col("fecha_cierre") <= F.col("ref")), "left").select("a.*", "fecha_cierre", "u", "m")
    age = F.datediff(F.col("ref"), F.col("fecha_cierre"))
    wk = F.floor(age / 7)
    g = j.groupBy("sucursal", "cliente", "distribuidor", "fecha_alta", "deuda_vencida", "ref",
                  "label").agg(
        F.max("fecha_cierre").alias("_last"),
        F.countDistinct(F.when(age < 28, wk)).alias("active_weeks_4"),
        F.countDistinct(F.when(age < 84, wk)).alias("active_weeks_12"),
        F.coalesce(F.sum(F.when(age < 28, F.col("u"))), F.lit(0)).alias("units_4"),
        F.coalesce(F.sum(F.when(age < 84, F.col("u"))), F.lit(0)).alias("units_12"),
        F.coalesce(F.sum(F.when(age < 84, F.col("m"))), F.lit(0)).alias("monto_12"))
    recency = F.coalesce(F.datediff(F.col("ref"), F.col("_last")), F.lit(365))
    return g.select(
        "sucursal", "cliente", "distribuidor", "label",
        F.least(recency, F.lit(365)).cast("double").alias("recency_days"),
        F.col("active_weeks_4").cast("double"), F.col("active_weeks_12").cast("double"),
        F.col("units_4").cast("double"), F.col("units_12").cast("double"),
        F.col("monto_12").cast("double"),
        F.coalesce(F.try_divide(F.greatest(F.col("units_4"), F.lit(0)) * 3 + 1,
                                F.greatest(F.col("units_12"), F.lit(0)) + 1), F.lit(1.0))
        .cast("double").alias("trend"),
        F.coalesce(F.col("deuda_vencida"), F.lit(0)).cast("double").alias("deuda"),
        (F.coalesce(F.col("deuda_vencida"), F.lit(0)) > 0).cast("double").alias("has_debt"),
        F.coalesce(F.datediff(F.col("ref"), F.col("fecha_alta")), F.lit(0)).cast("double")
        .alias("tenure_days"))


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           weightCol="_w", maxIter=50),
    ])


def _with_class_weights(df: DataFrame) -> DataFrame:
    pos = df.select(F.avg("label")).scalar()
    return df.withColumn("_w", F.when(F.col("label") == 1, 1 - pos).otherwise(pos))


def churn_risk_model(ventas: DataFrame, maestro: DataFrame, as_of=CHURN_AS_OF) -> DataFrame:
    """Risk (0..1) that each open outlet closes its account, with its main drivers.

    A logistic regression learns from accounts that closed during the sales
    history, comparing their buying and debt at closing with open accounts
    today; classes are weighted so rare closures count. Open accounts are banded
    by risk. Without a single closed or open account there is nothing to learn
    from, and risk and band are NULL.
    """
    feats = churn_features(ventas, maestro, as_of).persist()
    classes = feats.select("label").distinct().count()
    open_accts = feats.where(F.col("label") == 0)
    if classes == 2:
        model = churn_pipeline().fit(_with_class_weights(feats))
        scored = model.transform(open_accts.withColumn("_w", F.lit(1.0))).withColumn(
            "risk_score", vector_to_array("probability")[1])
    else:
        scored = open_accts.withColumn("risk_score", F.lit(None).cast("double"))
    band = (F.when(F.col("risk_score") >= 0.7, "high").when(F.col("risk_score") >= 0.4, "medium")
            .when(F.col("risk_score").isNotNull(), "low"))
    return scored.select("sucursal", "cliente", "distribuidor", "risk_score",
                         band.alias("risk_band"), "recency_days", "active_weeks_12", "trend",
                         "deuda")
