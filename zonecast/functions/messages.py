"""JSON codecs for the enriched topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast import schemas

# Strict JSON: names and texts in double quotes; NaN and Infinity are not numbers.
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
NUMBERS = r"BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\)"
KINDS = {"int": "BIGINT", "bigint": "BIGINT", "double": NUMBERS, "string": "STRING"}


def to_messages(df: DataFrame) -> DataFrame:
    """One JSON object per row, fields in column order, null fields omitted."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def decode_enriched(value: Column) -> Column:
    """Typed fields of an enriched payload plus ``is_object``.

    Fields take values of exactly their names and types; a field that is absent
    or of another type is null (so ``cluster`` never fills ``cid``).
    ``is_object`` tells whether the payload is one complete JSON object. It is parsed
    once, as the first of two array elements: the second shows that nothing but the
    payload stood before it. It holds a hash of the payload, which no payload can name itself.
    """
    fields = ", ".join(f"`{f.name}` VARIANT" for f in schemas.ENRICHED.fields)
    end = F.md5(value.cast("binary"))
    parts = F.from_json(F.concat(F.lit("["), value, F.lit(',{"__end":"'), end, F.lit('"}]')), f"ARRAY<STRUCT<{fields}, __end STRING>>", STRICT)
    is_object = F.coalesce((F.size(parts) == 2) & parts[0].isNotNull() & (parts[1]["__end"] == end), F.lit(False))

    def typed(name: str, kind: str) -> Column:
        found = parts[0][name]
        fits = F.schema_of_variant(found).rlike(f"^({KINDS[kind]})$")
        return F.when(is_object & fits, F.try_variant_get(found, "$", kind)).alias(name)

    return F.struct(*[typed(f.name, f.dataType.simpleString()) for f in schemas.ENRICHED.fields], is_object.alias("is_object"))
