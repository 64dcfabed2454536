"""Column expressions that turn raw topic payloads into typed readings.

A payload is UTF-8 text holding one reading line ``epoch_seconds,device,temp,humd,pres``,
usually wrapped in a JSON envelope ``{"str": "<line>"}``. Everything here is a built-in
Spark expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator of the reading line and the JSON member that holds the line.
FIELD_SEPARATOR = ","
ENVELOPE_MEMBER = "str"

# Zero-based positions of the fields in a reading line.
EVENT_TIME_FIELD = 0
DEVICE_FIELD = 1
MEASURE_FIELDS = {"temp": 2, "humd": 3, "pres": 4}
MEASURES = tuple(MEASURE_FIELDS)
MIN_FIELDS = 5

# A finite decimal number (sign, point and exponent allowed) with optional white space
# around it; group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Epoch seconds are held with microsecond precision; 18 integer digits is far beyond
# the timestamp range, so larger inputs become NULL instead of overflowing.
EPOCH_DECIMAL = "decimal(24,6)"

_INFINITY = float("inf")


def payload_text(value: Column) -> Column:
    """Binary payload as text; NULL when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_document(text: Column, objects_only: bool = True) -> Column:
    """Parse text as JSON into a variant, NULL when it is not valid JSON.

    With ``objects_only`` the (costlier) parse runs only on text that starts with ``{``,
    which is all an envelope can be.
    """
    doc = F.try_parse_json(text)
    if objects_only:
        return F.when(text.rlike(r"^\s*\{"), doc)
    return doc


def envelope_line(doc: Column) -> Column:
    """The string member ``str`` of a JSON object, NULL if absent or not a string."""
    path = f"$.{ENVELOPE_MEMBER}"
    member = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(doc, path, "string"))


def reading_line(text: Column, unwrap: bool = True) -> Column:
    """The reading line of a payload: the envelope's ``str`` member, else the whole text."""
    if not unwrap:
        return text
    return F.coalesce(envelope_line(json_document(text)), text)


def finite_number(field: Column, data_type: str = "float") -> Column:
    """Strict numeric parse: trimmed finite decimal text rounded to ``data_type``.

    Empty text, NaN, infinity, hex, suffixes such as ``1.5f`` and values beyond the
    range of the type are NULL.
    """
    value = F.regexp_extract(field, NUMBER_PATTERN, 1).try_cast(data_type)
    return F.when(F.abs(value) < F.lit(_INFINITY), value)


def epoch_seconds_timestamp(field: Column) -> Column:
    """Epoch seconds text to a timestamp, rounded half up to the microsecond."""
    number = F.regexp_extract(field, NUMBER_PATTERN, 1)
    size = F.abs(number.try_cast("double"))
    # Exponents can be huge: what rounds to 0 or is out of range anyway isn't written out as a decimal.
    seconds = F.when(size < 1e-7, F.lit(0).cast(EPOCH_DECIMAL)).when(size < 1e18, number.try_cast(EPOCH_DECIMAL))
    micros = (seconds * F.lit(1_000_000)).try_cast("bigint")
    return F.timestamp_micros(micros)


def with_reading_fields(
    df: DataFrame,
    value_col: str = "value",
    unwrap: bool = True,
    measure_type: str = "float",
    keep_fields: bool = False,
) -> DataFrame:
    """Add parsed ``device``, measures and ``event_time`` columns to a topic DataFrame.

    The costly part, decoding the text and splitting its line, runs once; the split
    fields leave it through a one-row generator, and each parsed column is a cheap
    expression over them. Catalyst pushes filters through projections by copying their
    expressions, which would decode and split every record twice when a query filters
    on ``device``; a filter cannot move below a generator, so it stops at the split
    fields. Parsed columns a query does not use are still pruned. With ``keep_fields``
    the helper columns ``_text`` and ``_fields`` stay for later checks.
    """
    staged = df.withColumn("_text", payload_text(F.col(value_col)))
    staged = staged.withColumn(
        "_fields", F.split(reading_line(F.col("_text"), unwrap), FIELD_SEPARATOR, -1)
    )
    passthrough = [F.col(f"`{c}`") for c in df.columns if c not in ("_text", "_fields")]
    if keep_fields:
        barrier = F.inline(F.array(F.struct(F.col("_text").alias("_text"), F.col("_fields").alias("_fields"))))
    else:
        barrier = F.explode(F.array(F.col("_fields"))).alias("_fields")
    staged = staged.select(*passthrough, barrier)
    fields = F.col("_fields")
    parsed = staged.withColumns(
        {
            "device": F.get(fields, DEVICE_FIELD),
            **{m: finite_number(F.get(fields, i), measure_type) for m, i in MEASURE_FIELDS.items()},
            "event_time": epoch_seconds_timestamp(F.get(fields, EVENT_TIME_FIELD)),
        }
    )
    return parsed if keep_fields else parsed.drop("_fields")


def payload_format(value: Column, text: Column) -> Column:
    """Classify a payload: null, envelope, other_json, bare or broken."""
    doc = F.try_parse_json(text)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(text.isNull(), F.lit("broken"))
        .when(envelope_line(doc).isNotNull(), F.lit("envelope"))
        .when(doc.isNotNull(), F.lit("other_json"))
        .when(F.size(F.split(text, FIELD_SEPARATOR, -1)) >= MIN_FIELDS, F.lit("bare"))
        .otherwise(F.lit("broken"))
    )


# Quarantine reasons in the order they are checked.
REJECT_REASONS = (
    "null_value",
    "bad_encoding",
    "too_few_fields",
    "empty_device",
    "bad_time",
    "bad_measure",
)


def reject_reason(value: Column) -> Column:
    """First failed check of a parsed record, NULL when it passes.

    Expects the columns produced by :func:`with_reading_fields` with ``keep_fields``.
    """
    fields = F.col("_fields")
    bad_measure = F.lit(False)
    for m in MEASURES:
        bad_measure = bad_measure | F.col(m).isNull()
    device_blank = F.regexp_replace(F.get(fields, DEVICE_FIELD), r"^\s+|\s+$", "") == ""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.col("_text").isNull(), F.lit("bad_encoding"))
        .when(F.size(fields) < MIN_FIELDS, F.lit("too_few_fields"))
        .when(device_blank, F.lit("empty_device"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(bad_measure, F.lit("bad_measure"))
    )


def encode_line(event_time: Column, device: Column, measures: list[Column]) -> Column:
    """Reading line with epoch seconds to six decimals; NULL fields become empty text."""
    seconds = (F.unix_micros(event_time).cast("decimal(20,0)") / F.lit(1_000_000)).cast(
        "decimal(20,6)"
    )
    clash = F.concat(F.lit("a device name holds the field separator: "), device)
    name = F.when(F.contains(device, F.lit(FIELD_SEPARATOR)), F.raise_error(clash)).otherwise(device)
    parts = [seconds.cast("string"), name] + [m.cast("string") for m in measures]
    return F.concat_ws(FIELD_SEPARATOR, *[F.coalesce(p, F.lit("")) for p in parts])


def envelope_json(line: Column) -> Column:
    """``{"str": "<line>"}`` with one space after the colon, JSON-escaped."""
    return F.regexp_replace(
        F.to_json(F.struct(line.alias(ENVELOPE_MEMBER))), r'^\{"str":', '{"str": '
    )
