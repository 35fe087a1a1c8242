"""Reports on a few made-up lines whose answers were worked out by hand."""

import datetime as dt
from decimal import Decimal

from starmart.plans import master
from starmart.schemas import MAESTRO


def _day(n):
    return dt.date(2025, 10, 1) + dt.timedelta(n)


def _master(spark, rows):
    """Master lines from dicts; ``day`` is the date of the file."""
    names = [*MAESTRO.column_names, "archivo"]
    full = [{"archivo": f"data/distribuidor_1/maestro/Maestro_{_day(r.pop('day')):%Y%m%d}_D1.csv", **r} for r in map(dict, rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], MAESTRO.raw_schema())


def test_debt_runs_end_at_null_zero_and_credit(spark):
    def history(outlet, *debts):
        return [{"sucursal": outlet, "cliente": 1, "distribuidor": 2, "day": 10 * i, "deuda_vencida": None if d is None else Decimal(d)}
                for i, d in enumerate(debts)]

    rows = [*history(1, 5, 6, 6, 7), *history(2, 5, None, 6, 7), *history(3, 0, 5), *history(4, 5, -1), *history(5, 5, 0, 9), *history(6, None)]
    rows.append({"sucursal": 1, "cliente": 1, "distribuidor": 3, "day": 35, "deuda_vencida": Decimal(7), "ciudad": "Salta"})
    found = {r.sucursal: (r.distribuidor, r.deuda_vencida, r.debt_since, r.days_in_debt, r.bucket)
             for r in master.debt_aging(_master(spark, rows), as_of=_day(41)).collect()}
    assert found == {1: (3, 7, _day(0), 41, "31-60"), 2: (2, 7, _day(20), 21, "0-30"),
                     3: (2, 5, _day(10), 31, "31-60"), 5: (2, 9, _day(20), 21, "0-30")}


def test_firm_debt_adds_up_over_codes_and_distributors(spark):
    rows = [{"sucursal": s, "cliente": c, "distribuidor": d, "cuit": t, "day": 0, "deuda_vencida": None if x is None else Decimal(x)}
            for s, c, d, t, x in [(1, 10, 1, "20-11111111-2", 5), (2, 11, 2, "20111111112", 7), (3, 11, 3, None, -50), (4, 12, None, None, 1),
                                  (5, 13, 1, None, None)]]
    found = sorted(map(tuple, master.firm_debt_exposure(_master(spark, rows)).collect()))
    assert found == [(10, 2, 3, 3, 2, 12), (12, 1, 1, 0, 0, 1), (13, 1, 1, 1, 0, 0)]
