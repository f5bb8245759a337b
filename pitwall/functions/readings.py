"""Sensor readings on the wire: JSON objects, and JSON arrays of them in notifications.

A reading looks like ``{"datetime": "2026-03-01T00:00:10.123456", "track": "x",
"air_temperature": 20.1}``; the measure field depends on the sensor topic. All decoding is done
with ``from_json`` so it stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Sensor topic -> the JSON field that carries its measure.
MEASURE_BY_TOPIC = {
    "air_temp": "air_temperature",
    "track_temp": "track_temperature",
    "humidity": "humidity",
    "air_pressure": "air_pressure",
}
TOPICS = tuple(MEASURE_BY_TOPIC)
MEASURE_FIELDS = tuple(MEASURE_BY_TOPIC.values())

CORRUPT = "_corrupt"

# Fields are read as text and measures cast afterwards, so a single odd field value nulls
# that field only instead of marking the whole record as corrupt.
READING_SCHEMA = T.StructType(
    [T.StructField("datetime", T.StringType()), T.StructField("track", T.StringType())]
    + [T.StructField(m, T.StringType()) for m in MEASURE_FIELDS]
)

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("MessageId", T.StringType()),
    T.StructField("Message", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often it is used.

    Spark copies an expensive expression into each filter and column that names it, unless a
    generator gives it out.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_reading(rows: DataFrame, value: str = "value", name: str = "r") -> DataFrame:
    """Replace a column of readings (text or UTF-8 bytes) by a struct of their text fields, NULL
    if the value is not exactly one JSON object.

    It is parsed as the only element of an array, since the parser passes over what follows a
    first object.
    """
    one = F.from_json(F.concat(F.lit("["), readable(value), F.lit("]")), T.ArrayType(READING_SCHEMA),
                      {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = with_once(rows, "_elements", one).drop(*([value] if value == name else []))
    return parsed.withColumn(name, F.when(F.size("_elements") == 1, F.col("_elements")[0])).drop("_elements")


def readable(value: Column | str) -> Column:
    """Bytes as text, with U+FFFD for what is no valid UTF-8, such as a character cut in two."""
    return F.make_valid_utf8(_c(value).cast("string"))


def encode_reading(topic: Column | str, datetime: Column | str, track: Column | str, value: Column | str) -> Column:
    """A reading as JSON text with exactly three fields, its measure named by topic. What is
    missing is written as null; NULL for an unknown topic."""
    text = None
    for t, field in MEASURE_BY_TOPIC.items():
        one = F.to_json(F.struct(_c(datetime).alias("datetime"), _c(track).alias("track"), _c(value).alias(field)),
                        {"ignoreNullFields": "false"})
        text = F.when(_c(topic) == t, one) if text is None else text.when(_c(topic) == t, one)
    return text


def measure_for_topic(parsed: Column, topic: Column | str) -> Column:
    """The measure of the field named for the row's topic, as double."""
    t = _c(topic)
    expr = None
    for name, field in MEASURE_BY_TOPIC.items():
        branch = parsed[field].try_cast("double")
        expr = F.when(t == name, branch) if expr is None else expr.when(t == name, branch)
    return expr


def parse_envelope(body: Column | str) -> Column:
    """Parse a notification envelope; its ``Message`` holds the readings array as text.

    NULL if ``Message`` is anything but text, such as an array itself.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_c(body)), "$.Message", "variant"))
    parsed = F.from_json(_c(body), ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return F.when(kind == "STRING", parsed)


def batch_elements(message: Column | str) -> Column:
    """The JSON texts of the elements of a readings array (NULL when not an array)."""
    return F.from_json(_c(message), T.ArrayType(T.StringType()), {"mode": "PERMISSIVE"})


def element_fields(element: Column | str) -> Column:
    """An array element as a map of field name to text, so present-but-null fields are visible."""
    return F.from_json(_c(element), T.MapType(T.StringType(), T.StringType()),
                       {"mode": "PERMISSIVE"})


def topic_of_fields(fields: Column) -> Column:
    """Topic named by the first measure field present in an element, NULL if none."""
    expr = None
    for name, field in MEASURE_BY_TOPIC.items():
        has = F.map_contains_key(fields, field)
        expr = F.when(has, F.lit(name)) if expr is None else expr.when(has, F.lit(name))
    return expr


def measure_name_of_fields(fields: Column) -> Column:
    expr = None
    for field in MEASURE_FIELDS:
        has = F.map_contains_key(fields, field)
        expr = F.when(has, F.lit(field)) if expr is None else expr.when(has, F.lit(field))
    return expr
