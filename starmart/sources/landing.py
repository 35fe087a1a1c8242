"""Landing files: CSV text received from distributors, parsed and typed on Spark.

A landing batch is a table of whole files (``ruta``, ``contenido``,
``recibido``). Parsing runs in the JVM with two possessive regular
expressions, one per file and task:

* a record ends at LF or CRLF outside quoted sections (which may contain commas,
  line breaks and doubled quotes); an empty line is a record with one empty field;
* a field starts at the beginning of a record or right after a comma, and is
  either a quoted section or a run of characters up to the next comma.

Quoted fields lose their outer quotes and doubled quotes become one; an empty
field, quoted or not, is NULL. A byte-order mark is dropped and a final line
ending creates no record. Nothing is passed through Python per row.

Loading checks files and lines against the feed's columns: a header that
differs, a line with too many fields or a value that does not parse fails the
load. File-level checks run first as a small aggregate; line-level checks are
evaluated inside the write itself (``raise_error``), so a bad line fails the
job without a second parse, and the previous table is never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.paths import distributor_from_path
from starmart.schemas import FEEDS, LISTED_DISTRIBUTORS, Feed

# One CSV record (group 1) with its line ending. A quote that is never closed runs to the end of the file.
RECORD_PATTERN = (r'((?:[^"\r\n]++|\r(?!\n)|"(?:[^"]++|"")*+(?:"|\z))*+)(?:\r?\n|\z)')
# One field: at the start of the record or after a comma; quoted, or up to the next comma.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"|[^,]*+)'

_BIGINT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


class LandingError(RuntimeError):
    """A landing batch breaks a loading rule; nothing was written."""


# -- parsing ---------------------------------------------------------------

def _strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^﻿", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value != "", value)


def _raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)


def split_fields(record: Column) -> Column:
    """The fields of one record as array<string>, unquoted, empty fields NULL."""
    return F.transform(_raw_fields(record), _unquote)


def file_records(landing: DataFrame) -> DataFrame:
    """One row per landing file with its records as text: (ruta, recibido, n_bytes, records)."""
    # The pattern also matches the empty rest after the last record.
    found = F.regexp_extract_all(_strip_bom(F.col("contenido")), F.lit(RECORD_PATTERN), 1)
    return landing.select("ruta", "recibido", F.octet_length("contenido").alias("n_bytes"), found.alias("records")).withColumn(
        "records", F.slice("records", F.lit(1), F.size("records") - 1))


def parse_records(landing: DataFrame) -> DataFrame:
    """Every record of every file as text fields: (ruta, record_no, n_fields, fields, raw_text).

    ``record_no`` counts from 0, the header.
    """
    per_file = file_records(landing)
    exploded = per_file.select("ruta", F.posexplode("records").alias("record_no", "raw_text"))
    fields = split_fields(F.col("raw_text"))
    return exploded.select(
        "ruta", F.col("record_no").cast("long"), F.size(fields).cast("int").alias("n_fields"),
        fields.alias("fields"), "raw_text")


def parse_landing_records(landing: DataFrame) -> DataFrame:
    """Records and fields of every '.csv' landing file, header included."""
    csv = landing.where(F.col("ruta").endswith(".csv"))
    return parse_records(csv).select("ruta", "record_no", "n_fields", "fields")


# -- typing and checks -------------------------------------------------------

def typed_value(value: Column, dtype: T.DataType, day_counts: bool = False) -> tuple[Column, Column]:
    """(typed value, parses) for one text field; NULL text always parses.

    With ``day_counts``, a date may also be a whole number of days since 1970-01-01.
    """
    if isinstance(dtype, T.LongType):
        ok = value.rlike(_BIGINT) & value.try_cast("long").isNotNull()
        return value.try_cast("long"), value.isNull() | ok
    if isinstance(dtype, T.DoubleType):
        ok = value.rlike(_DOUBLE) & value.try_cast("double").isNotNull()
        return value.try_cast("double"), value.isNull() | ok
    if isinstance(dtype, T.DateType):
        parsed = F.try_to_date(value, "yyyy-MM-dd")
        ok = value.rlike(_DATE) & parsed.isNotNull()
        if day_counts:
            days = F.when(value.rlike(_BIGINT), value.try_cast("int"))
            counted = F.when(days.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(days))
            parsed, ok = F.coalesce(F.when(ok, parsed), counted), ok | counted.isNotNull()
        return parsed, value.isNull() | ok
    if isinstance(dtype, T.DecimalType):
        ok = value.rlike(_DECIMAL) & value.try_cast(dtype.simpleString()).isNotNull()
        return value.try_cast(dtype.simpleString()), value.isNull() | ok
    return value, F.lit(True)


def feed_marker_match(feed: Feed) -> Column:
    return F.col("ruta").contains(feed.marker)


def strict_path_match(feed: Feed, distributors=LISTED_DISTRIBUTORS) -> Column:
    ks = "|".join(str(k) for k in distributors)
    pattern = rf"^data/distribuidor_({ks})/{feed.folder}/{feed.prefix}[^/]*\.csv$"
    return F.col("ruta").rlike(pattern)


def feed_lines(landing: DataFrame, feed: Feed) -> DataFrame:
    """Data records of the feed's selected files, typed, with their checks.

    Columns: the feed's columns, ``archivo`` (= ruta), ``record_no`` (from 1),
    ``raw_text``, ``header_ok``, ``n_fields``, ``n_header``, ``values_ok``.
    """
    # The header is a column before the records are exploded: otherwise every
    # line would carry all records of its file. Fields are split once per line.
    per_file = file_records(landing).where(F.size("records") > 0).select(
        "ruta", split_fields(F.try_element_at("records", F.lit(1))).alias("_header"), "records")
    with_header = (per_file.select("ruta", "_header", F.posexplode("records").alias("record_no", "raw_text"))
                   .where(F.col("record_no") > 0)
                   .withColumn("_fields", _raw_fields(F.col("raw_text"))))
    fields = F.col("_fields")
    # Spark compiles the unquoting of single fields, but not that of a whole array.
    texts = {f"_text{i}": _unquote(F.try_element_at(fields, F.lit(i + 1))) for i in range(len(feed.columns))}
    with_header = with_header.withColumns(texts)
    expected = F.array(*[F.lit(c) for c in feed.column_names])
    cols, oks = [], []
    for i, (name, dtype) in enumerate(feed.columns):
        value, ok = typed_value(F.col(f"_text{i}"), dtype, feed.day_counts)
        cols.append(value.alias(name))
        oks.append(ok)
    values_ok = oks[0]
    for ok in oks[1:]:
        values_ok = values_ok & ok
    return with_header.select(
        *cols, F.col("ruta").alias("archivo"), F.col("record_no").cast("long"), "raw_text",
        (F.col("_header") == expected).alias("header_ok"),
        F.size(fields).alias("n_fields"), F.size("_header").alias("n_header"),
        values_ok.alias("values_ok"))


def line_problem(strict: bool = False) -> Column:
    """Why a data line cannot be loaded, or NULL: header, extra_fields, short_line, bad_value."""
    c = (F.when(~F.col("header_ok"), "header")
         .when(F.col("n_fields") > F.col("n_header"), "extra_fields"))
    if strict:
        c = c.when(F.col("n_fields") < F.col("n_header"), "short_line")
    return c.when(~F.col("values_ok"), "bad_value")


def _check_files(selected: DataFrame, feed: Feed, strict: bool) -> None:
    """File-level rules, evaluated before any write: some file matches, headers agree.

    Zero-byte files count as matching (they are skipped when loading) but
    have no header to check.
    """
    per_file = file_records(selected).select(
        "ruta", "n_bytes", split_fields(F.try_element_at("records", F.lit(1))).alias("_header"))
    expected = F.array(*[F.lit(c) for c in feed.column_names])
    wrong = (F.col("n_bytes") > 0) & (F.col("_header").isNull() | (F.col("_header") != expected))
    summary = per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(wrong).alias("bad"),
        F.min(F.when(wrong, F.col("ruta"))).alias("first_bad"),
        F.collect_set(distributor_from_path(F.col("ruta"))).alias("dists"),
    ).first()
    if summary["files"] == 0 and not strict:
        raise LandingError(f"no landing file matches {feed.marker!r}")
    if summary["bad"]:
        raise LandingError(f"{summary['bad']} {feed.name} file(s) have a header other than "
                           f"{feed.header!r}, e.g. {summary['first_bad']}")
    if strict:
        missing = sorted(set(LISTED_DISTRIBUTORS) - set(summary["dists"] or []))
        if missing:
            raise LandingError(f"no {feed.name} file for distributor(s) {missing}")


def select_feed_files(landing: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    return landing.where(strict_path_match(feed) if strict else feed_marker_match(feed))


def load_feed(landing: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Typed raw rows of one feed, failing on any rule the batch breaks.

    ``strict=False`` is the combined loader: any file whose path contains the
    feed marker, short lines padded with NULL. ``strict=True`` is the per-feed
    loader: only ``data/distribuidor_K/<feed>/<Prefix>*.csv`` for the listed
    distributors, each of which must send a file, and short lines fail.
    File-level rules are checked now; line-level rules fail the job that first
    evaluates the returned DataFrame (normally its write).
    """
    selected = select_feed_files(landing, feed, strict)
    _check_files(selected, feed, strict)
    lines = feed_lines(selected, feed)
    problem = line_problem(strict)
    message = F.concat(F.lit(f"cannot load {feed.name} line "), F.col("archivo"), F.lit(":"),
                       F.col("record_no").cast("string"), F.lit(" ("), problem, F.lit(")"))
    guarded = F.when(problem.isNotNull(), F.raise_error(message)).otherwise(F.col("archivo"))
    return lines.select(*feed.column_names, guarded.alias("archivo"))


def feed_good_and_bad(landing: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined lines) of one feed; never fails on a bad line."""
    lines = feed_lines(select_feed_files(landing, feed), feed)
    problem = line_problem(strict=False)
    tagged = lines.withColumn("reason", problem)
    good = tagged.where(F.col("reason").isNull()).select(*feed.column_names, "archivo")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        F.col("archivo").alias("ruta"), F.lit(feed.name).alias("feed"), "record_no", "reason",
        "raw_text")
    return good, bad


# -- file verdicts -----------------------------------------------------------

def file_feed(ruta: Column) -> Column:
    """Feed whose marker the path contains (master, sales, stock order), else NULL."""
    out = F.lit(None).cast("string")
    for feed in reversed(list(FEEDS.values())):
        out = F.when(ruta.contains(feed.marker), F.lit(feed.name)).otherwise(out)
    return out


def landing_file_date(ruta: Column) -> Column:
    """First valid yyyymmdd group after a feed prefix in the path, else NULL."""
    prefixes = "|".join(f.prefix for f in FEEDS.values())
    digits = F.regexp_extract(ruta, rf"(?:{prefixes})[^/]*?([0-9]{{8}})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def validate_landing_files(landing: DataFrame) -> DataFrame:
    """A verdict for every landing file: feed, distributor, date, bad lines, accepted or not."""
    files = file_records(landing).select(
        "ruta", "n_bytes", "records", file_feed(F.col("ruta")).alias("feed"))
    per_feed = []
    for feed in FEEDS.values():
        lines = feed_lines(landing.where(file_feed(F.col("ruta")) == feed.name), feed)
        bad = (F.col("n_fields") > F.col("n_header")) | ~F.col("values_ok")
        per_feed.append(lines.groupBy(F.col("archivo").alias("ruta")).agg(
            F.count_if(bad).alias("_bad"), F.bool_and("header_ok").alias("_hdr_ok")))
    bad_counts = per_feed[0].unionByName(per_feed[1]).unionByName(per_feed[2])
    headers = files.select(
        "ruta", split_fields(F.try_element_at("records", F.lit(1))).alias("_header"))
    expected = F.lit(None).cast("array<string>")
    for feed in FEEDS.values():
        expected = F.when(F.col("feed") == feed.name,
                          F.array(*[F.lit(c) for c in feed.column_names])).otherwise(expected)
    j = (files.join(bad_counts, "ruta", "left").join(headers, "ruta", "left"))
    data_lines = F.greatest(F.size("records") - 1, F.lit(0)).cast("long")
    header_bad = F.col("_header").isNull() | (F.col("_header") != expected)
    bad_lines = F.when(F.col("feed").isNull(), F.lit(None).cast("long")).when(
        (F.col("n_bytes") > 0) & header_bad, F.lit(None).cast("long")).otherwise(
        F.coalesce(F.col("_bad"), F.lit(0)).cast("long"))
    status = (F.when(F.col("feed").isNull(), F.struct(F.lit("ignored"), F.lit("no_feed")))
              .when(F.col("n_bytes") == 0, F.struct(F.lit("empty"), F.lit("no_rows")))
              .when(header_bad, F.struct(F.lit("rejected"), F.lit("header")))
              .when(bad_lines > 0, F.struct(F.lit("rejected"), F.lit("bad_lines")))
              .when(data_lines == 0, F.struct(F.lit("empty"), F.lit("no_rows")))
              .otherwise(F.struct(F.lit("accepted"), F.lit(None).cast("string"))))
    return j.select(
        "ruta", "feed", distributor_from_path(F.col("ruta")).alias("distribuidor"),
        landing_file_date(F.col("ruta")).alias("file_date"), data_lines.alias("data_lines"),
        bad_lines.alias("bad_lines"), status.col1.alias("status"), status.col2.alias("reason"))


# -- schema detection ---------------------------------------------------------

def infer_feed_schema(landing: DataFrame) -> DataFrame:
    """Column names and types each feed's files support, as schema detection would see them.

    Files whose header differs from the first selected file's (in path order)
    are ignored. A column's type is the first of bigint, double, date, string
    that every non-empty value parses as.
    """
    out = None
    for feed in FEEDS.values():
        per_file = file_records(select_feed_files(landing, feed)).where(F.size("records") > 0)
        per_file = per_file.select(
            "ruta", "records", split_fields(F.try_element_at("records", F.lit(1))).alias("_header"))
        first_header = per_file.select(F.min_by("_header", "ruta")).scalar()
        same = per_file.where(F.col("_header") == first_header)
        values = same.select("_header", F.posexplode("records").alias("record_no", "raw_text")) \
            .where(F.col("record_no") > 0) \
            .select("_header", F.posexplode(split_fields(F.col("raw_text"))).alias("pos", "v")) \
            .where(F.col("pos") < F.size("_header"))
        v = F.col("v")
        is_date = v.rlike(_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
        stats = values.groupBy("pos").agg(
            F.count("v").alias("_n"),
            F.bool_and(v.isNull() | (v.rlike(_BIGINT) & v.try_cast("long").isNotNull())).alias("_l"),
            F.bool_and(v.isNull() | (v.rlike(_DOUBLE) & v.try_cast("double").isNotNull())).alias("_d"),
            F.bool_and(v.isNull() | is_date).alias("_t"))
        cols = per_file.where(F.col("_header") == first_header).limit(1).select(
            F.posexplode("_header").alias("pos", "column_name"))
        typed = cols.join(stats, "pos", "left").select(
            F.lit(feed.name).alias("feed"), (F.col("pos") + 1).cast("int").alias("position"),
            F.regexp_replace("column_name", "^﻿", "").alias("column_name"),
            F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, "string")
            .when(F.col("_l"), "bigint").when(F.col("_d"), "double").when(F.col("_t"), "date")
            .otherwise("string").alias("inferred_type"))
        out = typed if out is None else out.unionByName(typed)
    return out


def landing_arrival_delay(landing: DataFrame, late_hours: float = 36.0) -> DataFrame:
    """Hours between each dated file's business date (UTC midnight) and its arrival."""
    fd = landing_file_date(F.col("ruta"))
    rows = landing.select("ruta", "recibido", fd.alias("file_date")).where(
        F.col("file_date").isNotNull())
    # The day starts in UTC, whatever the session's time zone.
    start = F.unix_date("file_date").cast("long") * 86_400_000_000
    hours = (F.unix_micros("recibido") - start) / 3.6e9
    return rows.select("ruta", distributor_from_path(F.col("ruta")).alias("distribuidor"),
                       "file_date", "recibido", hours.alias("delay_hours"),
                       (hours > late_hours).alias("late"))


# Reference SQL (DuckDB, landing_files registered as a view).
LANDING_ARRIVAL_DELAY_SQL = """
WITH f AS (
  SELECT ruta, recibido,
         try_strptime(NULLIF(regexp_extract(
           ruta, '(Maestro_|Venta_Clientes_|StockPeriodo_)[^/]*?([0-9]{8})', 2), ''),
           '%Y%m%d')::DATE AS file_date
  FROM landing_files)
SELECT ruta, CAST(NULLIF(regexp_extract(ruta, '(^|/)distribuidor_([0-9]+)/', 2), '') AS BIGINT)
         AS distribuidor,
       file_date, recibido,
       (epoch_us(recibido) - epoch_us(CAST(file_date AS TIMESTAMP))) / 3.6e9 AS delay_hours,
       (epoch_us(recibido) - epoch_us(CAST(file_date AS TIMESTAMP))) / 3.6e9 > 36 AS late
FROM f WHERE file_date IS NOT NULL
"""
