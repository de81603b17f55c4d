"""JSON field access on text columns through Spark's variant type.

``try_parse_json`` turns malformed text into null, and ``variant_get`` without a
target type keeps the JSON type, so a missing field (SQL null) can be told apart
from a JSON ``null`` and a string from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(col: Column) -> Column:
    """Variant of the JSON text, null when it is not valid JSON.

    The parser stops after the first value, so text behind it would pass. Only a
    text that is a single value parses both as an object's field and as an array's element.
    An object may hold a key twice, as in JSON itself; Spark rejects that unless the
    session says otherwise, so this sets ``spark.sql.variant.allowDuplicateKeys`` there.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    field_value = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    return F.when(element.isNotNull(), F.try_variant_get(field_value, "$.v", "variant"))


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type name of a variant: OBJECT<...>, ARRAY<...>, STRING, BOOLEAN, BIGINT, VOID..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(kind(v).startswith("OBJECT<"), F.lit(False))


def string_at(v: Column, path: str) -> Column:
    """The string at ``path``, or null when absent, JSON null or not a string."""
    f = field(v, path)
    return F.when(kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def integer_at(v: Column, path: str) -> Column:
    """The 64-bit integer at ``path``, or null when absent or anything else."""
    f = field(v, path)
    return F.when(kind(f).isin(*INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def flag_label(v: Column, path: str = "$.bot") -> Column:
    """'bot', 'non-bot' or '' for a change event's flag.

    '' when the text is not a JSON object or has no such field; 'bot' for JSON
    true, the string "true" or a non-zero integer; 'non-bot' for anything else,
    JSON null included.
    """
    f = field(v, path)
    t = kind(f)
    is_bot = (F.when(t == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))
              .when(t == "STRING", F.try_variant_get(f, "$", "string") == F.lit("true"))
              .when(t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.try_variant_get(f, "$", "decimal(38,0)") != 0)
              .otherwise(F.lit(False)))
    return (F.when(~is_object(v) | f.isNull(), F.lit(""))
            .when(F.coalesce(is_bot, F.lit(False)), F.lit("bot"))
            .otherwise(F.lit("non-bot")))


def single_entry_json(key: Column, value: Column) -> Column:
    """JSON text of a one-entry object, such as {"bot":3}."""
    return F.to_json(F.create_map(key, value))
