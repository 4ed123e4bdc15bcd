"""JSON payload expressions.

Payloads stay as text at rest so unmodelled fields survive; they are parsed
on read with a fixed schema that names only the modelled arrays, so Spark
never materialises wind speed or metadata.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger import schemas

# A malformed element must stop the job rather than silently null its whole
# array, so payloads are parsed in FAILFAST mode.
_STRICT = {"mode": "FAILFAST"}


def weather_series(payload: Column) -> Column:
    """Parse a weather payload into ``hourly`` with the four modelled arrays.

    A missing or JSON-null ``hourly`` or array is NULL, an empty array stays
    empty, JSON null elements are NULL and quoted numeric text reads as the
    number.
    """
    return F.from_json(payload, schemas.WEATHER_PAYLOAD, _STRICT)


def parse_weather(payload: Column, fields: list[str]) -> Column:
    """``hourly`` with its time labels and the named number arrays, read as in :func:`weather_series`."""
    numbers = "".join(f", {field}: array<{schemas.MEASURE.simpleString()}>" for field in fields)
    return F.from_json(payload, f"hourly struct<time: array<string>{numbers}>", _STRICT).getField("hourly")


def weather_times(payload: Column) -> Column:
    """The ``hourly.time`` labels alone, so a defect in a measure cannot fail them."""
    return F.from_json(payload, "hourly struct<time: array<string>>", _STRICT).getField("hourly").getField("time")


def aq_series(body: Column) -> Column:
    """Parse an air-quality body into ``hourly`` with the four pollutant series as doubles.

    Bare NaN tokens read as NaN; JSON null elements are NULL.
    """
    return F.from_json(body, schemas.AQ_PAYLOAD, {"mode": "FAILFAST", "allowNonNumericNumbers": "true"})


def series_or_empty(series: Column) -> Column:
    """A missing or null series is an empty array."""
    return F.coalesce(series, F.array().cast("array<double>"))


# Strict JSON: no single quotes, unquoted names, leading zeros, raw control
# characters or non-numeric numbers. A malformed text lands in the corrupt column.
_STRICT_CHECK = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
}
_WHITE_SPACE = " \t\n\r"


def is_json_object(body: Column) -> Column:
    """True when the text is one well-formed JSON object (repeated keys allowed).

    The parser stops after the first value, so the text must also be exactly
    one element of an array and a whole value of an object. Trailing text
    breaks one of the two.
    """
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT_CHECK)
    wrapped = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string, _corrupt string", _STRICT_CHECK)
    single = (F.size(elements) == 1) & wrapped.getField("_corrupt").isNull()
    parsed = F.from_json(body, "_corrupt string", _STRICT_CHECK)
    trimmed = F.btrim(body, F.lit(_WHITE_SPACE))
    shaped = trimmed.startswith("{") & trimmed.endswith("}")
    return F.coalesce(parsed.isNotNull() & parsed.getField("_corrupt").isNull() & shaped & single, F.lit(False))


def is_json_object_allow_nan(body: Column) -> Column:
    """As :func:`is_json_object`, also accepting bare NaN number tokens.

    NaN only occurs as a number token, so replacing the token with 0 outside
    strings keeps the structure and lets the strict parser decide. The
    replacement looks for NaN after a separator, which cannot match inside a
    well-formed string value where it would follow a letter or quote.
    """
    scrubbed = F.regexp_replace(body, r"([\[,:]\s*)-?NaN(?=\s*[\],}])", "$10")
    return is_json_object(scrubbed)


def hourly_is_object(body: Column) -> Column:
    """True when ``hourly`` is present and holds a JSON object."""
    raw = F.from_json(body, "hourly string").getField("hourly")
    return F.coalesce(F.ltrim(raw).startswith("{"), F.lit(False))
