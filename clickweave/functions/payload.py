"""JSON payload access through Spark's variant type.

``try_parse_json`` turns text into a variant (null when the text is not one
complete JSON value), and ``schema_of_variant`` tells the JSON type of a
field, so a number is never mistaken for a string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent (no NaN,
# Infinity, currency signs or decimal commas).
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "INT", "SMALLINT", "TINYINT", "FLOAT")


def with_json_value(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``: the variant of ``text`` when it is exactly one JSON value.

    Same rule as :func:`parse_json_value`, with the parse in its own
    projection so that it runs once per row (the parsed value is read twice
    and Spark does not repeat an expensive expression across projections).
    """
    staged = df.withColumn("_wrapped", _sealed(text))
    return staged.withColumn(out, _single(F.col("_wrapped"), text)).drop("_wrapped")


def parse_json_value(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else null.

    Spark's JSON parser stops after the first complete value and ignores
    whatever follows, so the text is parsed as the first element of an array
    whose second is the text's own hash: anything after the value then hides or
    displaces the hash.  Surrounding white space is allowed.
    """
    return _single(_sealed(text), text)


def _sealed(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _single(sealed: Column, text: Column) -> Column:
    whole = F.try_variant_get(sealed, "$[1]", "long") == F.xxhash64(text)
    return F.when(whole, F.variant_get(sealed, "$[0]", "variant"))


def _object_shaped(text: Column) -> Column:
    # Starts with { and ends with }: together with a single parsed value this
    # makes the text one JSON object (and rejects junk after a closing ]).
    ws = F.lit(" \t\r\n")
    return F.ltrim(text, ws).startswith("{") & F.rtrim(text, ws).endswith("}")


def parse_json_object(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else null."""
    return F.when(_object_shaped(text), parse_json_value(text))


def json_kind(v: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, null, object, array."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _is_string(field: Column) -> Column:
    return F.schema_of_variant(field) == "STRING"


def _as_string(field: Column) -> Column:
    """The text of a JSON string value; null for every other JSON type."""
    return F.when(_is_string(field), field.cast("string"))


def _as_number(field: Column) -> Column:
    """A JSON number, or a JSON string holding a decimal number once spaces
    are trimmed, as a double; 0.0 otherwise."""
    kind = F.schema_of_variant(field)
    text = F.trim(field.cast("string"))
    is_number = kind.startswith("DECIMAL") | kind.isin(*_NUMBER_TYPES)
    value = F.when(is_number, F.try_variant_get(field, "$", "double")).when(
        (kind == "STRING") & text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double")
    )
    return F.coalesce(value, F.lit(0.0))


def object_fields(text: Column, keys) -> Column:
    """Struct of the named top-level fields (as variants) of ``text`` when it
    is exactly one JSON object; null otherwise.  The text is parsed once and
    the object is cast once to a struct of variant fields."""
    shape = ", ".join(f"`{k}` variant" for k in keys)
    return F.try_variant_get(parse_json_object(text), "$", f"struct<{shape}>")


PAYLOAD_KEYS = ("page", "referrer", "product_id", "value")


def _fields_struct(f: Column) -> Column:
    return F.struct(
        _as_string(f["page"]).alias("page"),
        _as_string(f["referrer"]).alias("referrer"),
        _as_string(f["product_id"]).alias("product_id"),
        _as_number(f["value"]).alias("purchase_value"),
    )


def payload_fields(payload: Column) -> Column:
    """Struct of page, referrer, product_id (strings) and purchase_value.

    Keys other than the four are ignored; a null payload, an empty object or
    text that is not one complete JSON object gives three nulls and 0.0.
    As a single expression the parse is repeated per field; on a DataFrame
    prefer :func:`with_payload_fields`, which parses once.
    """
    return _fields_struct(object_fields(payload, PAYLOAD_KEYS))


def with_payload_fields(df: DataFrame, payload: Column, out: str) -> DataFrame:
    """Add ``out``: the struct of :func:`payload_fields`, parsing each
    payload once (object check, parse and cast in their own projections)."""
    shape = ", ".join(f"`{k}` variant" for k in PAYLOAD_KEYS)
    staged = with_json_value(df.withColumn("_ptext", payload), F.col("_ptext"), "_pvalue")
    staged = staged.withColumn(
        "_pfields",
        F.when(_object_shaped(F.col("_ptext")), F.try_variant_get(F.col("_pvalue"), "$", f"struct<{shape}>")),
    )
    return staged.withColumn(out, _fields_struct(F.col("_pfields"))).drop("_ptext", "_pvalue", "_pfields")
