"""Column expressions for pickup lines written as ``dt,lat,lon,base``.

Two readings exist. The CSV scan (``csv_fields``) reads a line as Spark's CSV reader does:
quotes are removed and unreadable fields become null. It is stricter on rare texts, such as
hexadecimal numbers or a quote that is never closed. The strict ingestion
(``with_strict_parse``) follows the stream job: the line is split at every comma,
trailing empty fields are dropped, at least four fields must remain and the
two coordinates must be finite decimal numbers; anything else is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast import schemas

# Leading and trailing characters up to U+0020 (spaces and control characters).
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A date-time written exactly as yyyy-MM-dd HH:mm:ss.
PLAIN_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

REASON_SHORT = "short"
REASON_BAD_NUMBER = "bad_number"


def split_fields(value: Column) -> Column:
    """Split at every comma and drop trailing empty fields."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def plain_datetime(text: Column) -> Column:
    """The UTC instant written exactly as ``yyyy-MM-dd HH:mm:ss``, or null."""
    return F.regexp_extract(text, PLAIN_DATETIME, 0).try_cast("timestamp")


def arrival_lag(value: Column, arrived: Column) -> Column:
    """Seconds (with fractions) from the pickup time written before the first comma of
    ``value`` to ``arrived``; null when that text is not an exact ``yyyy-MM-dd HH:mm:ss``."""
    pickup = plain_datetime(F.substring_index(value, ",", 1))
    return (F.unix_micros(arrived) - F.unix_micros(pickup)) / F.lit(1_000_000.0)


# At least four fields once trailing empty fields are dropped: three commas with a
# non-comma character somewhere after the third.
FOUR_FIELDS = r"(?s)^[^,]*,[^,]*,[^,]*,.*[^,]"
# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Fields 2 and 3 as decimal numbers, each allowed characters up to U+0020 around it.
NUMBER_FIELDS = rf"(?s)^[^,]*,[\x00-\x20]*({DECIMAL})[\x00-\x20]*,[\x00-\x20]*({DECIMAL})[\x00-\x20]*,"


def with_strict_parse(df: DataFrame, value: str = "value") -> DataFrame:
    """Append the strict parse of column ``value``: ``dt, lat, lon, base, reason``.

    ``reason`` is null for an accepted line, ``'short'`` when fewer than four
    fields remain and ``'bad_number'`` when a coordinate is not a finite decimal
    number. ``dt`` and ``base`` are kept as written. Every check is a single
    regular expression over the raw line, so the parse stays cheap even where
    the optimizer inlines it into a filter.
    """
    v = F.col(value)
    fields = F.split(v, ",", -1)
    lat = F.regexp_extract(v, NUMBER_FIELDS, 1).try_cast("double")
    lon = F.regexp_extract(v, NUMBER_FIELDS, 2).try_cast("double")
    parsed = df.select(
        *[F.col(c) for c in df.columns],
        F.get(fields, 0).alias("dt"),
        lat.alias("lat"),
        lon.alias("lon"),
        F.get(fields, 3).alias("base"),
        v.rlike(FOUR_FIELDS).alias("_four"),
    )
    finite = (F.abs("lat") < F.lit(float("inf"))) & (F.abs("lon") < F.lit(float("inf")))
    reason = F.when(~F.col("_four"), F.lit(REASON_SHORT)).when(~F.coalesce(finite, F.lit(False)), F.lit(REASON_BAD_NUMBER))
    return parsed.withColumn("reason", reason).drop("_four")


def fail_on_reject(reason: Column, where: Column) -> Column:
    """Raise an error naming ``where`` when ``reason`` (from ``with_strict_parse``) is set."""
    return F.when(
        reason.isNotNull(),
        F.raise_error(F.concat(F.lit("malformed pickup line ("), reason, F.lit(") at "), where)),
    )


CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "timestampFormat": DATETIME_FORMAT,
    "timeZone": "UTC",
    "nanValue": "NaN",
}


def is_blank(value: Column) -> Column:
    """True for lines the CSV reader skips: nothing but characters up to U+0020."""
    return ~value.rlike(r"[^\x00-\x20]")


# A comma and the CSV field after it, in quotes or up to the next comma.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def csv_number(text: Column) -> Column:
    """The number that ``text`` writes in decimal digits, or NaN; null for anything else. Spaces around it are allowed."""
    return F.when(text.rlike(rf"^\s*(?:{DECIMAL}|NaN)\s*\z"), F.trim(text).try_cast("double"))


def csv_text(field: Column) -> Column:
    """The text of a CSV field: one wholly in double quotes loses them, and two quotes inside stand for one."""
    quoted = field.rlike(r'(?s)^".*"\z') & (F.length(field) > 1)
    return F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """CSV reading of the lines in column ``value`` with the fixed pickup schema.

    Unreadable, empty and missing fields are null. Every step is a projection of its own, so
    that the next one reads its columns and a line is taken apart only once.
    """
    names = schemas.PICKUP.fieldNames()
    line = F.concat(F.lit(","), F.regexp_replace(value, r"\r\z", ""))
    fields = lines.select(F.regexp_extract_all(line, F.lit(CSV_FIELD)).alias("fields"))
    written = fields.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)])
    texts = written.select(*[csv_text(F.col(name)).alias(name) for name in names])
    return texts.select(
        plain_datetime(F.col("dt")).alias("dt"),
        csv_number(F.col("lat")).alias("lat"),
        csv_number(F.col("lon")).alias("lon"),
        F.nullif("base", F.lit("")).alias("base"),
    )
