"""JSON decoding, validation and re-encoding of telemetry payloads.

Everything here is a built-in Spark expression, so decoding runs inside
whole-stage code generation with no Python on the executors.

A payload is valid when it is strict JSON (double quotes, no NaN/Infinity
literals, white space around it allowed, text after the closing brace
ignored) whose top level is an object holding the seven required fields as
JSON numbers, spelled exactly, and the two optional fields as numbers or
null.  A repeated name counts with its last value; extra keys are ignored.

Rejected payloads get one reason, tried in this order:

``malformed_json``  NULL, empty or blank text, or text that is not strict JSON
``wrong_type``      the top level is not an object, or a message field holds a
                    string, Boolean, object or array
``missing_field``   anything else: a required field is absent, null or only
                    present in another letter case
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.schemas import MESSAGE_FIELDS, REQUIRED_FIELDS

_CORRUPT = "_corrupt_record"
_JSON_BLANKS = " \t\r\n"

# Jackson options that make Spark's JSON reader strict: no single quotes and no
# bare NaN/Infinity.  Leading zeros, comments and unquoted names are refused by
# default.  A corrupt-record column marks type errors as well as syntax errors.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
}

_TYPED_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType()) for f in MESSAGE_FIELDS] + [T.StructField(_CORRUPT, T.StringType())])
# The nine fields as VARIANT keep each field's JSON type, with the last of repeated
# names winning, and the corrupt-record marker still flags text that is not JSON or
# whose top level is not an object.
_VARIANT_SCHEMA = T.StructType(
    [T.StructField(f, T.VariantType()) for f in MESSAGE_FIELDS] + [T.StructField(_CORRUPT, T.StringType())])
# Declares no field, so it only checks that the text is one JSON object.
_SHAPE_SCHEMA = T.StructType([T.StructField(_CORRUPT, T.StringType())])
_ARRAY_SCHEMA = T.ArrayType(T.StringType())
_ARRAY_OPTIONS = {k: v for k, v in STRICT_JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def typed_payload(value: Column) -> Column:
    """from_json of the nine message fields as doubles, with a corrupt-record marker."""
    return F.from_json(value, _TYPED_SCHEMA, STRICT_JSON_OPTIONS)


def variant_payload(value: Column) -> Column:
    """from_json of the nine message fields as VARIANT values, with a corrupt-record marker."""
    return F.from_json(value, _VARIANT_SCHEMA, STRICT_JSON_OPTIONS)


def _number_or_null(field: Column) -> Column:
    """An absent field, a JSON null or a JSON number."""
    kind = F.schema_of_variant(field)
    return field.isNull() | F.is_variant_null(field) | kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def reject_reason(value: Column, typed: Column, variant: Column) -> Column:
    """The reject reason of a payload, or NULL when it is a valid message.

    ``typed`` is ``typed_payload(value)``; ``variant`` is ``variant_payload(value)``
    and is only read for payloads that the typed parse marked corrupt.  The
    typed parse stops at the first value of the wrong type, so a repeated
    name whose earlier value is a string but whose last value is a number is
    judged from the variant parse, where the last value counts.
    """
    body = F.btrim(value, F.lit(_JSON_BLANKS))
    complete = reduce(lambda a, b: a & b, [typed[f].isNotNull() for f in REQUIRED_FIELDS])
    well_typed = reduce(lambda a, b: a & b, [_number_or_null(variant[f]) for f in MESSAGE_FIELDS])
    present = reduce(lambda a, b: a & b, [variant[f].isNotNull() & ~F.is_variant_null(variant[f])
                                          for f in REQUIRED_FIELDS])
    no_reason = F.lit(None).cast("string")
    return (
        # The typed parse gives a NULL struct exactly for NULL, empty and blank text, so the
        # payload is trimmed only on the rare corrupt path below.
        F.when(typed.isNull(), F.lit("malformed_json"))
        .when(typed[_CORRUPT].isNull(), F.when(complete, no_reason).otherwise(F.lit("missing_field")))
        .when(variant[_CORRUPT].isNull(),
              F.when(~well_typed, F.lit("wrong_type")).when(present, no_reason).otherwise(F.lit("missing_field")))
        # The VARIANT parse also refuses repeated names nested inside a message field; when a
        # parse that declares no field accepts the text, such a field holds an object: wrong type.
        .when(body.startswith(F.lit("{")),
              F.when(F.from_json(value, _SHAPE_SCHEMA, STRICT_JSON_OPTIONS)[_CORRUPT].isNull(), F.lit("wrong_type"))
              .otherwise(F.lit("malformed_json")))
        # A top-level array is valid JSON of the wrong shape; reading it as strings accepts any
        # elements, objects with repeated names included, and still refuses broken text.
        .when(body.startswith(F.lit("[")),
              F.when(F.from_json(value, _ARRAY_SCHEMA, _ARRAY_OPTIONS).isNotNull(), F.lit("wrong_type"))
              .otherwise(F.lit("malformed_json")))
        .when(F.try_parse_json(value).isNotNull(), F.lit("wrong_type"))
        .otherwise(F.lit("malformed_json"))
    )


def decode_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the nine typed message fields and ``reason`` to every row.

    Valid rows get their numbers and a NULL reason; rejected rows get NULL
    fields and a reason.  Each payload is parsed once into doubles; only the
    few that parse marks corrupt are parsed again into VARIANT fields.  The
    decoded struct is expanded with ``inline`` so that later filters on
    ``reason`` are not pushed below it and do not re-parse the payload.
    """
    value = F.col(value_col)
    keep = [F.col(c) for c in df.columns]
    step = df.select(*keep, typed_payload(value).alias("_typed"))
    variant = F.when(F.col("_typed")[_CORRUPT].isNotNull(), variant_payload(value))
    step = step.select(*keep, F.col("_typed"), variant.alias("_variant"))
    step = step.select(*keep, F.col("_typed"), F.col("_variant"),
                       reject_reason(value, F.col("_typed"), F.col("_variant")).alias("_reason"))
    fields = [F.when(F.col("_reason").isNull(),
                     F.when(F.col("_variant").isNull(), F.col("_typed")[f])
                     .otherwise(F.try_variant_get(F.col("_variant")[f], "$", "double"))).alias(f)
              for f in MESSAGE_FIELDS]
    decoded = F.struct(*fields, F.col("_reason").alias("reason"))
    return step.select(*keep, F.inline(F.array(decoded)))


def decode_with_quoted_numbers(df: DataFrame) -> DataFrame:
    """``decode_messages`` under a wider rule: a string whose whole text is a JSON number counts as that number.

    A payload with such strings in message fields is written anew without the
    quotation marks and then decoded like any other.
    """
    def written(field: str) -> Column:
        value = F.col("_fields")[field]
        text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return F.when(value.isNotNull(), F.concat(F.lit(f'"{field}":'), F.when(text.rlike(_JSON_NUMBER), text).otherwise(F.to_json(value))))

    # A payload that is no JSON object is left to decode_messages, which says why.
    parsed = df.withColumn("_fields", variant_payload(F.col("value")))
    plain = F.concat(F.lit("{"), F.concat_ws(",", *[written(f) for f in MESSAGE_FIELDS]), F.lit("}"))
    readable = F.col("_fields").isNotNull() & F.col("_fields")[_CORRUPT].isNull()
    rewritten = parsed.withColumn("_plain", F.when(readable, plain).otherwise(F.col("value"))).drop("_fields")
    return decode_messages(rewritten, "_plain").drop("_plain")


def encode_message(prefix: str = "") -> Column:
    """Compact JSON of the nine fields in published order; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(prefix + f).alias(f) for f in MESSAGE_FIELDS]))
