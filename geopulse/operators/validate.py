"""Decode, validate and normalise raw event documents.

A raw event is one JSON object with a ``time`` (epoch milliseconds) and a
``venue`` object holding ``country``, ``city``, ``lat`` and ``lon``; other
fields are ignored.  Validation checks presence, not type: a key whose value
is null still counts.  Normalisation then coerces leniently (see
geopulse.functions.jsonfields): the country is upper-cased text, the city
lower-cased text (no trimming, no accent folding), the coordinates numbers and
the time a number truncated to whole milliseconds.

Every record gets the first rule it fails, in this order:

``not_json``       value null, not UTF-8, not JSON, or not one JSON object
``no_venue``       no ``venue`` key
``missing_field``  no ``time`` key, venue not an object, or a venue field absent
``bad_time``       event time outside the years 0001 to 9999
``valid``          none of the above

Each document is parsed exactly once, materialising only ``time`` and
``venue``.  One projection parses it and reads every needed field
(common-subexpression elimination shares the parse), and a
generator (``explode`` of a one-element array) fences that projection, so the
optimizer cannot copy the parse into the filters that follow; without the
fence every pushed-down predicate would parse the document again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import jsonfields as J
from geopulse.functions.timefmt import MAX_EVENT_MILLIS_EXCLUSIVE, MIN_EVENT_MILLIS
from geopulse.sources.lines import BOM

NOT_JSON = "not_json"
NO_VENUE = "no_venue"
MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"
VALID = "valid"
BLANK = "blank"

REASONS = (NOT_JSON, NO_VENUE, MISSING_FIELD, BAD_TIME, VALID)

EVENT_COLUMNS = ("country", "city", "lat", "lon", "event_time")


def _document_text(value: Column) -> Column:
    """UTF-8 text of a record value with one leading byte-order mark removed.

    NULL when the value is NULL or not valid UTF-8.
    """
    text = value.cast("string")
    text = F.when(F.is_valid_utf8(text), text)
    return F.when(text.startswith(BOM), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


_FIELDS = {
    "_f_time": "$.time",
    "_f_venue": "$.venue",
    "_f_country": "$.venue.country",
    "_f_city": "$.venue.city",
    "_f_lat": "$.venue.lat",
    "_f_lon": "$.venue.lon",
    "_f_country_digits": "$.venue.country",
    "_f_city_digits": "$.venue.city",
}
_OBJECT = "_is_object"


def _is_object_text(text: Column) -> Column:
    # One object ends with its closing brace, JSON white space aside.  Trimming
    # works from the end, so long documents are not scanned.
    return F.rtrim(text, F.lit(" \t\r\n")).endswith("}")


# Top-level fields read as VARIANT: the parser materialises only these two
# subtrees and skips the rest of the document (descriptions can be long).
# Missing keys come back as SQL NULL, JSON nulls as variant nulls, and a
# repeated key keeps its last value.
# The parser stops after a complete value, so each text is parsed as the first
# element of an array that a marker closes: anything between the object and the
# marker breaks the array or adds elements.
_DOCUMENT_SCHEMA = "array<struct<time: variant, venue: variant, _end: int>>"
_END_MARKER = ',{"_end":0}]'
# Strict JSON: no single quotes or NaN/Infinity literals, as a standard parser.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


def extract_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the raw field variants the jobs read, parsing each document once.

    One projection parses the document (only ``time`` and ``venue`` are
    materialised) and reads every venue field from it; Spark's
    common-subexpression elimination evaluates the parse once per row there.
    A generator then fences the result, so later filters read the field
    columns instead of being rewritten into fresh parses.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = _document_text(F.col(value_col))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(_END_MARKER)), _DOCUMENT_SCHEMA, _JSON_OPTIONS)
    doc = F.get(parsed, F.lit(0))
    venue = doc.getField("venue")
    is_object = F.coalesce(
        (F.size(parsed) == 2) & doc.isNotNull() & F.get(parsed, F.lit(1)).getField("_end").isNotNull() & _is_object_text(text),
        F.lit(False),
    )
    fields = [
        is_object.alias(_OBJECT),
        doc.getField("time").alias("_f_time"),
        venue.alias("_f_venue"),
        J.field(venue, "$.country").alias("_f_country"),
        J.field(venue, "$.city").alias("_f_city"),
        J.field(venue, "$.lat").alias("_f_lat"),
        J.field(venue, "$.lon").alias("_f_lon"),
        J.written_digits(J.field(venue, "$.country"), text, "venue", "country").alias("_f_country_digits"),
        J.written_digits(J.field(venue, "$.city"), text, "venue", "city").alias("_f_city_digits"),
    ]
    # The struct is built in a projection, where common subexpressions are
    # shared; inside the generator itself each field would parse again.
    staged = df.select("*", F.struct(*fields).alias("_fields"))
    fenced = staged.select(*df.columns, F.explode(F.array("_fields")).alias("_g"))
    return fenced.select(*df.columns, *[F.col(f"_g.{c}").alias(c) for c in [_OBJECT, *_FIELDS]])


def _event_time_millis(time_field: Column) -> Column:
    number = J.as_double(time_field)
    return F.when(F.isnan(number), F.lit(0.0)).otherwise(number)


def _rules():
    """Column expressions of the validation rules over extracted field columns."""
    time_f = F.col("_f_time")
    country_f, city_f = F.col("_f_country"), F.col("_f_city")
    lat_f, lon_f = F.col("_f_lat"), F.col("_f_lon")
    millis = _event_time_millis(time_f)
    has_venue = J.is_present(F.col("_f_venue"))
    all_fields = (
        J.is_present(time_f) & J.is_present(country_f) & J.is_present(city_f)
        & J.is_present(lat_f) & J.is_present(lon_f)
    )
    in_range = (millis > F.lit(float(MIN_EVENT_MILLIS - 1))) & (millis < F.lit(float(MAX_EVENT_MILLIS_EXCLUSIVE)))
    reason = (
        F.when(~F.col(_OBJECT), F.lit(NOT_JSON))
        .when(~has_venue, F.lit(NO_VENUE))
        .when(~all_fields, F.lit(MISSING_FIELD))
        .when(~in_range, F.lit(BAD_TIME))
        .otherwise(F.lit(VALID))
    )
    values = {
        "country": F.upper(F.coalesce("_f_country_digits", J.as_text(country_f))),
        "city": F.lower(F.coalesce("_f_city_digits", J.as_text(city_f))),
        "lat": J.as_double(lat_f),
        "lon": J.as_double(lon_f),
        # Only in range may the time be turned into a timestamp.
        "event_time": F.timestamp_millis(F.when(in_range, millis).cast("long")),
    }
    return {"object": F.col(_OBJECT), "venue": has_venue, "fields": all_fields, "in_range": in_range,
            "reason": reason, "values": values}


def _passthrough(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (_OBJECT, *_FIELDS)]


def assess_fields(df: DataFrame) -> DataFrame:
    """Add ``reason`` and the normalised event columns to extracted fields.

    The event columns are filled for valid rows and NULL otherwise.
    """
    rules = _rules()
    ok = rules["object"] & rules["venue"] & rules["fields"] & rules["in_range"]
    return df.select(
        *_passthrough(df), rules["reason"].alias("reason"),
        *[F.when(ok, expr).alias(name) for name, expr in rules["values"].items()],
    )


def normalize_events(decoded: DataFrame) -> DataFrame:
    """Typed events of decoded documents: ``country, city, lat, lon, event_time``.

    Rows whose event time falls outside the years 0001 to 9999 are dropped.
    """
    rules = _rules()
    kept = decoded.where(rules["in_range"])
    return kept.select(*_passthrough(decoded), *[expr.alias(name) for name, expr in rules["values"].items()])


def assess_events(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Every input row with its ``reason`` and, when valid, its event columns.

    Input columns other than ``value_col`` pass through unchanged.
    """
    return assess_fields(extract_fields(df, value_col))


def decode_events(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Documents that parse as one JSON object, with their raw field variants."""
    return extract_fields(df, value_col).where(F.col(_OBJECT))


def require_venue(decoded: DataFrame) -> DataFrame:
    """Decoded documents that have a ``venue`` key (null counts as present)."""
    return decoded.where(J.is_present(F.col("_f_venue")))


def require_fields(decoded: DataFrame) -> DataFrame:
    """Decoded documents with ``time`` and the venue's country, city, lat and lon keys."""
    present = [J.is_present(F.col(c)) for c in ("_f_time", "_f_country", "_f_city", "_f_lat", "_f_lon")]
    cond = present[0]
    for p in present[1:]:
        cond = cond & p
    return decoded.where(cond)


def clean_events(df: DataFrame, value_col: str = "value", keep_value: bool = False) -> DataFrame:
    """Valid events only: input columns (minus the raw value) plus
    ``country, city, lat, lon, event_time``.  Replays are kept.

    The composition of decode_events, require_venue, require_fields and
    normalize_events, with the three presence checks in one filter.
    """
    rules = _rules()
    decoded = extract_fields(df, value_col).where(rules["object"] & rules["venue"] & rules["fields"])
    out = normalize_events(decoded)
    return out if keep_value else out.drop(value_col)


def located_events(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid events as ``clean_events`` gives them, and those that only lack a country or city key.

    The text of an absent key is NULL.
    """
    present = [J.is_present(F.col(c)) for c in ("_f_time", "_f_lat", "_f_lon")]
    decoded = extract_fields(df, value_col).where(F.col(_OBJECT) & present[0] & present[1] & present[2])
    return normalize_events(decoded).drop(value_col)


def invalid_events(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Rejected rows with their ``reason``; event columns dropped."""
    return (
        assess_events(df, value_col)
        .where(F.col("reason") != VALID)
        .drop(*EVENT_COLUMNS)
    )


def field_profile(df: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per parsed JSON object with the kind of each field the jobs read.

    Columns: ``field`` and ``kind`` for ``time``, ``venue`` and the four venue
    fields; a venue field is ``absent`` when the venue is absent or not an
    object.
    """
    parsed = extract_fields(df, value_col).where(F.col(_OBJECT))
    names = {
        "_f_time": "time", "_f_venue": "venue", "_f_country": "venue.country",
        "_f_city": "venue.city", "_f_lat": "venue.lat", "_f_lon": "venue.lon",
    }
    kinds = F.array(*[F.struct(F.lit(label).alias("field"), J.field_kind(F.col(col)).alias("kind"))
                      for col, label in names.items()])
    return parsed.select(F.inline(kinds))
