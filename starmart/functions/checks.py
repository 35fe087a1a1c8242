"""Data-quality checks on master columns: tax ids and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first ten CUIT digits in the modulo-11 check digit.
CUIT_WEIGHTS = [5, 4, 3, 2, 7, 6, 5, 4, 3, 2]

# Bounding box of Argentina used to judge outlet coordinates, in degrees.
LATITUDE_BOX = (-56.0, -21.0)
LONGITUDE_BOX = (-74.0, -53.0)


def cuit_digits(cuit: Column) -> Column:
    """The tax id with dashes and spaces removed."""
    return F.regexp_replace(cuit, "[- ]", "")


def cuit_format_ok(digits: Column) -> Column:
    return digits.rlike("^[0-9]{11}$")


def cuit_expected_check_digit(digits: Column) -> Column:
    """Modulo-11 check digit of the first ten digits (11 gives 0, 10 gives 9)."""
    weighted = sum(
        F.substring(digits, i + 1, 1).cast("int") * w for i, w in enumerate(CUIT_WEIGHTS)
    )
    v = F.lit(11) - (weighted % 11)
    return F.when(v == 11, 0).when(v == 10, 9).otherwise(v)


def cuit_check_ok(digits: Column) -> Column:
    """True when the eleventh digit matches; NULL when the format is invalid."""
    last = F.substring(digits, 11, 1).cast("int")
    return F.when(cuit_format_ok(digits), last == cuit_expected_check_digit(digits))


def _inside(lat: Column, lon: Column, lat_box, lon_box) -> Column:
    return lat.between(lat_box[0], lat_box[1]) & lon.between(lon_box[0], lon_box[1])


def coordinate_status(lat: Column, lon: Column, lat_box=LATITUDE_BOX,
                      lon_box=LONGITUDE_BOX) -> Column:
    """'missing', 'zero', 'ok', 'swapped' or 'outside', first match wins."""
    return (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when((lat == 0) & (lon == 0), "zero")
        .when(_inside(lat, lon, lat_box, lon_box), "ok")
        .when(_inside(lon, lat, lat_box, lon_box), "swapped")
        .otherwise("outside")
    )
