"""Decoding terminal request bodies.

A terminal posts ``{"card_id", "direction", "serial", "ip", "fw"}`` as JSON.
Bodies are decoded as VARIANT so that the JSON type of each value is known:
the service treats ``0``, ``false``, ``null`` and ``""`` as missing, accepts a
numeric card id as its text, and fails on a truthy non-string direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("card_id", "direction", "serial", "ip", "fw")


def _json_type(v: str, schema: str) -> Column:
    """JSON type name of a VARIANT column: string, number, boolean, null, object, array."""
    t = F.col(schema)
    return (F.when(F.col(v).isNull(), F.lit(None).cast("string"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def _top_level(body: str) -> Column:
    """A JSON object without its nested objects and arrays, and without the texts that could hide one.

    The outer brace goes first, then whatever holds no further bracket, once for each bracket there is.
    """
    plain = F.regexp_replace(F.col(body), r'("[^"\\{}\[\]:,]*")|"(?:[^"\\]|\\.)*"', "$1")
    inner = F.regexp_replace(plain, r"\A\s*\{", "")
    depth = F.length(F.regexp_replace(inner, r"[^{\[]", ""))
    return F.aggregate(F.sequence(F.lit(0), depth), inner,
                       lambda rest, _: F.regexp_replace(rest, r"[{\[][^{}\[\]]*[}\]]", ""))


def _as_sent(body: str, field: str) -> Column:
    """A field's value as text; a number in the spelling of the body, such as 1.50."""
    text = F.try_variant_get(f"_{field}_v", "$", "string")
    number = F.try_variant_get(f"_{field}_v", "$", "double")
    spelled = F.regexp_extract_all(_top_level(body), F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    is_number = ~F.col(f"_{field}_s").isin("STRING", "BOOLEAN", "VOID") & number.isNotNull()
    return F.when(is_number, F.coalesce(F.try_element_at(spelled, F.lit(-1)), text)).otherwise(text)


def parse_scan_bodies(requests: DataFrame, body: str = "body") -> DataFrame:
    """One row per request with the five fields as text and their JSON types.

    ``parsed`` is true only for a strict JSON object (double quotes only,
    surrounding white space allowed).  Field values are text: strings as sent,
    numbers in JSON spelling, ``true``/``false``, and NULL for JSON null or an
    absent key.  ``<field>_type`` holds the JSON type, NULL when absent.

    Parsing stops at the end of the first value, so the body is parsed as the one
    element of an array.  Only a body with a ``]`` could end that array early; it
    must also parse as a value of an object.

    Each intermediate VARIANT is a named column, parsed once per row; the
    expressions that use it refer to it by name, which keeps the generated
    code small.
    """
    wrapped = lambda before, after: F.try_parse_json(F.concat(F.lit(before), F.col(body), F.lit(after)))
    out = requests.withColumn("_pa", wrapped("[", "]"))
    out = out.select("*", F.try_variant_get("_pa", "$[0]", "variant").alias("_pv"))
    whole = ~F.contains(F.col(body), F.lit("]")) | wrapped('{"v":', "}").isNotNull()
    out = out.withColumn("parsed", F.coalesce(F.schema_of_variant("_pv").startswith("OBJECT")
                                              & F.try_variant_get("_pa", "$[1]", "variant").isNull()
                                              & whole, F.lit(False)))
    out = out.select("*", *[F.when(F.col("parsed"), F.try_variant_get("_pv", f"$.{f}", "variant"))
                            .alias(f"_{f}_v") for f in FIELDS])
    out = out.select("*", *[F.schema_of_variant(f"_{f}_v").alias(f"_{f}_s") for f in FIELDS])
    cols = []
    for f in FIELDS:
        cols += [_json_type(f"_{f}_v", f"_{f}_s").alias(f"{f}_type"),
                 _as_sent(body, f).alias(f),
                 F.when(F.col(f"_{f}_s") != "STRING", F.try_variant_get(f"_{f}_v", "$", "double"))
                 .alias(f"_{f}_num")]
    keep = [c for c in requests.columns if c not in FIELDS]
    # The decoded fields leave through a generator.  Filters on them then stay
    # above it; pushed below, they would repeat the JSON parse once for every
    # reference to a decoded field.
    decoded = F.inline(F.array(F.struct(F.col("parsed"), *cols)))
    return out.select(*keep, decoded)


def _falsy(name: str) -> Column:
    """The service's notion of a missing value: absent, null, false, 0 or ""."""
    t = F.col(f"{name}_type")
    return (t.isNull() | (t == "null")
            | ((t == "boolean") & (F.col(name) == "false"))
            | ((t == "number") & (F.col(f"_{name}_num") == 0))
            | ((t == "string") & (F.col(name) == "")))


def decoded_requests(requests: DataFrame) -> DataFrame:
    """Distinct request events with decoded fields and the flags admission needs.

    Replayed envelopes (same ``event_id``) are exact copies and count once.
    ``distinct`` runs as a hash aggregate with a map-side pre-aggregation, so
    an envelope replayed many times is collapsed before the shuffle.
    """
    return decode_fields(requests.distinct())


def decode_fields(requests: DataFrame) -> DataFrame:
    """The fields and flags admission needs, for requests that are already distinct."""
    p = parse_scan_bodies(requests)
    dtype = F.col("direction_type")
    explicit = F.when((dtype == "string") & F.upper(F.col("direction")).isin("IN", "OUT"),
                      F.upper(F.col("direction")))
    bad_direction = (((dtype == "boolean") & (F.col("direction") == "true"))
                     | ((dtype == "number") & (F.col("_direction_num") != 0))
                     | dtype.isin("array", "object"))
    too_long = ((F.length(F.rtrim(F.col("serial"))) > 50)
                | (F.length(F.rtrim(F.col("ip"))) > 45)
                | (F.length(F.rtrim(F.col("fw"))) > 10))
    return p.select(
        "event_id", "received_at", "body", "parsed",
        F.when(F.col("parsed") & ~_falsy("card_id"), F.col("card_id")).alias("card_id"),
        F.when(F.col("parsed") & ~_falsy("serial"), F.col("serial")).alias("serial"),
        F.when(F.col("parsed"), F.col("ip")).alias("ip"),
        F.when(F.col("parsed"), F.col("fw")).alias("fw"),
        F.when(F.col("parsed"), F.col("direction")).alias("sent_direction"),
        explicit.alias("explicit_direction"),
        F.coalesce(bad_direction, F.lit(False)).alias("bad_direction"),
        F.coalesce(too_long, F.lit(False)).alias("too_long"),
    )
