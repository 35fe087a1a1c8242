"""Planning models: k-means fixed point, held-out forecast accuracy, churn scores."""

import math

from pyspark.sql import functions as F

from starmart.plans import models as M
from starmart.plans.cleaning import maestro_latest_snapshot
from starmart.sources import tables


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl, dn = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dl / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dn / 2) ** 2
    return 2 * M.EARTH_KM * math.asin(math.sqrt(h))


def test_route_zones_assign_every_outlet_to_nearest_zone(spark, data_dir):
    maestro = tables.maestro(spark, f"{data_dir}/sf0.01")
    zones = M.route_zones(maestro, zones=4, iterations=30).collect()
    outlets = M.outlet_locations(maestro).collect()
    assert len(zones) == len(outlets)
    assert len({(z.distribuidor, z.sucursal) for z in zones}) == len(zones)
    cents = {(z.distribuidor, z.zone): (z.zone_lat, z.zone_lon) for z in zones}
    for z in zones:
        mine = _km((z.lat, z.lon), cents[(z.distribuidor, z.zone)])
        others = [_km((z.lat, z.lon), c) for (d, _), c in cents.items() if d == z.distribuidor]
        assert mine <= min(others) + 1e-6
        assert math.isclose(mine, z.distance_km, rel_tol=1e-6, abs_tol=1e-6)
    assert all(1 <= z.zone <= 4 for z in zones)


def test_forecast_beats_repeating_last_week_on_held_out_weeks(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        ventas = tables.ventas(spark, f"{data_dir}/{folder}")
        fc = M.demand_forecast_weekly(ventas)
        assert fc.where(F.col("forecast_units") < 0).count() == 0
        weeks = {r.semana_inicio.isoformat() for r in fc.select("semana_inicio").distinct().collect()}
        assert weeks == {"2025-12-01", "2025-12-08", "2025-12-15", "2025-12-22"}
        assert M.forecast_error(fc, ventas) <= M.forecast_error(M.last_week_forecast(ventas), ventas)


def test_churn_scores_open_accounts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ventas, maestro = tables.ventas(spark, root), tables.maestro(spark, root)
    rows = M.churn_risk_model(ventas, maestro).collect()
    assert len(rows) == M.churn_features(ventas, maestro).where("label = 0").count()
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)
    assert {r.risk_band for r in rows} <= {"low", "medium", "high"}


def test_churn_without_closures_keeps_every_open_account(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ventas = tables.ventas(spark, root).withColumn("fecha_cierre", F.lit("2030-01-01").cast("date"))
    maestro = tables.maestro(spark, root).withColumn("fecha_baja", F.lit(None).cast("date"))
    rows = M.churn_risk_model(ventas, maestro).collect()
    assert len(rows) == maestro_latest_snapshot(maestro).count() > 0
    assert {(r.risk_score, r.risk_band, r.recency_days) for r in rows} == {(None, None, 365.0)}
