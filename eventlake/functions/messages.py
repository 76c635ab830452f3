"""Column expressions that turn message bytes into event fields.

Parsing is strict JSON (no single quotes, no NaN/Infinity tokens) and permissive
about shape: a message never fails the query, bad input only nulls what it
cannot fill.  Every expression is a Catalyst built-in (``from_json``), so rows
never pass through Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.schema import EVENT_SCHEMA

CORRUPT_FIELD = "_corrupt_text"

# Options of the JSON reader: standard JSON only, PERMISSIVE so nothing is dropped.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}

_FLAGGED_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text, byte for byte (escapes are not resolved)."""
    return _col(value).cast("string")


# An object with at most one object in it and no other braces: nothing can follow it unseen.
_PLAIN_OBJECT = r'\A\s*\{[^{}\\]*(\w"\s*:\s*\{[^{}\\]*\}[^{}\\]*)?\}\s*\z'


def whole_text(text: Column | str) -> Column:
    """The text if it can be a single JSON object, else null: the parser would accept an object followed by anything.

    Where braces leave that open, the text must also be one element of an array
    and the value of a field.
    """
    text = _col(text)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    value = F.from_json(F.concat(F.lit('{"e":'), text, F.lit("}")), "struct<e: map<string,string>>", JSON_OPTIONS)["e"]
    return F.when(text.rlike(_PLAIN_OBJECT) | text.rlike(r"\}\s*\z") & (F.size(elements) == 1) & value.isNotNull(), text)


def parse_event(text: Column | str) -> Column:
    """Parse event JSON text against the fixed event schema.

    Text fields take any JSON scalar as text; ids, quantity and rating need a JSON
    integer that fits 32 bits; price needs a JSON number.  A field of the wrong
    type is null on its own, a non-object payload is null, and null, empty,
    malformed or non-object text gives a struct whose fields are all null.
    """
    return F.from_json(whole_text(text), EVENT_SCHEMA, JSON_OPTIONS)


def parse_event_flagged(text: Column | str) -> Column:
    """Like :func:`parse_event`, plus a ``_corrupt_text`` field holding text that did not parse cleanly."""
    options = dict(JSON_OPTIONS, columnNameOfCorruptRecord=CORRUPT_FIELD)
    return F.from_json(whole_text(text), _FLAGGED_SCHEMA, options)


def is_json_object(text: Column | str) -> Column:
    """True when the text is one standard JSON object (``{}`` included)."""
    return F.from_json(whole_text(text), "map<string,string>", JSON_OPTIONS).isNotNull()


def message_fault(value: Column | str = "value") -> Column:
    """Classify a message: ``empty``, ``malformed``, ``field_type`` or null when it is clean.

    * empty: the value is null or decodes to empty text;
    * malformed: the text is not a single JSON object (junk, truncated, arrays, ``null``);
    * field_type: an object whose payload is not an object, or whose ids, quantity
      or rating are not 32-bit integers, or whose price is not a number.

    Explicit JSON nulls, missing keys and ``{}`` are clean.
    """
    text = decode_value(value)
    flagged = parse_event_flagged(text)
    return (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(~is_json_object(text), F.lit("malformed"))
        .when(flagged.getField(CORRUPT_FIELD).isNotNull(), F.lit("field_type"))
    )
