"""Facts encoded in landing file paths.

Paths look like ``data/distribuidor_N/<feed>/<Prefix>_YYYYMMDD_Dnnnn.csv``;
re-sent copies end in ``_reenvio.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 'distribuidor_K' folder anywhere in the path.
_DISTRIBUTOR = r"(?:^|/)distribuidor_([0-9]+)/"
# The depot code that follows the file date.
_DEPOT = r"_[0-9]{8}_(D[0-9]+)"


def distributor_from_path(path: Column) -> Column:
    """Distributor code K of the path's ``distribuidor_K`` folder, else NULL."""
    digits = F.regexp_extract(path, _DISTRIBUTOR, 1)
    return F.when(digits != "", digits.cast("long"))


def file_date_from_path(path: Column, prefix: str | None = None) -> Column:
    """The ``yyyymmdd`` date right after the feed prefix, else NULL.

    Without a prefix, the first eight-digit group after any feed prefix.
    """
    if prefix is None:
        pattern = r"(?:Maestro_|Venta_Clientes_|StockPeriodo_)([0-9]{8})"
    else:
        pattern = prefix + r"([0-9]{8})"
    digits = F.regexp_extract(path, pattern, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def depot_from_path(path: Column) -> Column:
    """The sending depot code (``Dnnnn``) as text, else NULL."""
    code = F.regexp_extract(path, _DEPOT, 1)
    return F.when(code != "", code)


def canonical_file(path: Column) -> Column:
    """The path of the original file for a re-sent copy: '_reenvio' removed."""
    return F.regexp_replace(path, "_reenvio", "")
