"""Column expressions that decode and encode the five-field activity event.

Wire form: one JSON object ``{"userId", "eventId", "eventType", "pageId",
"timestamp"}``.  Decoding parses each payload with ``try_parse_json`` into a
VARIANT, checks the binding rules on it, and reads the five field texts with one
``from_json``; all of it is JVM expressions:

* the payload is UTF-8 text holding one JSON object; text after the object is
  ignored, names must be double-quoted (single quotes, ``NaN``, truncation fail
  the parse);
* every name is one of the five (exact case), and no value is an object or array;
* ``userId`` is present and not null;
* the four text fields take a JSON string verbatim (unescaped), or a number or
  boolean as written; absent or null gives null;
* ``timestamp`` (``ts_ms``) is a 64-bit integer as is, a decimal number truncated
  toward zero, or a string holding an integer; absent or null gives 0; anything else
  rejects the record;
* ``event_time`` is null when no timestamp can hold ``ts_ms``.

``schema_of_variant`` renders the parsed object's field types as
``OBJECT<name: TYPE, ...>`` with names sorted; string tests and one regular
expression over it check the name set and that all values are scalars.  A
repeated name takes its last value, but the rules hold for the values before it too.
The VARIANT parse refuses such a payload, so its types are read from a map of its fields.

Most payloads are written exactly as the producer writes them, without escapes.  One regular expression
recognises those, and their fields are then cut out without a parse (``plain_event``).  The rules for all other
payloads (``parsed_event``) stand in lambda functions, which Spark evaluates as they are.  Compiled into the loop over
the rows, they would make its method so long that every row takes three times as long, plain ones too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire names of the event's fields, in the producer's declaration order, and the
# column each one decodes to.
WIRE_FIELDS = ["userId", "eventId", "eventType", "pageId", "timestamp"]
TEXT_FIELDS = {"userId": "user_id", "eventId": "event_id", "eventType": "event_type", "pageId": "page_id"}

EVENT_COLUMNS = ["user_id", "event_id", "event_type", "page_id", "ts_ms", "event_time"]

# Types schema_of_variant reports for JSON scalars a field may hold.
_SCALAR_TYPE = r"(?:STRING|BIGINT|DECIMAL\(\d+,\d+\)|DOUBLE|BOOLEAN|VOID)"
_NAME = "(?:" + "|".join(sorted(WIRE_FIELDS)) + ")"
_FIELD = f"{_NAME}: {_SCALAR_TYPE}"
FLAT_EVENT_OBJECT = f"^OBJECT<(?:{_FIELD}(?:, {_FIELD})*)?>$"
INTEGER_TEXT = r"^-?[0-9]+\z"
# The producer's wire form where nothing has to be unescaped.
_PLAIN_TEXT = r'"[^"\\\x00-\x1f]*+"'
PLAIN_EVENT = (r"\A\{" + ",".join(f'"{name}":{_PLAIN_TEXT}' for name in TEXT_FIELDS)
               + r',"timestamp":(?:0|-?[1-9][0-9]{0,17})\}\z')
PLAIN_SCHEMA = "OBJECT<eventId: STRING, eventType: STRING, pageId: STRING, timestamp: BIGINT, userId: STRING>"
# Epoch milliseconds that a timestamp, which counts microseconds in 64 bits, can hold.
LAST_TIMESTAMP_MS = (1 << 63) // 1000 - 1

# Reasons reported for rejected records, in the order the checks apply.
REASON_NULL_VALUE = "null value"
REASON_NOT_UTF8 = "value is not valid UTF-8"
REASON_NOT_JSON = "not parseable JSON"
REASON_NOT_OBJECT = "not a JSON object"
REASON_NESTED = "object or array value"
REASON_UNKNOWN_FIELD = "unknown field name"
REASON_NO_USER = "userId absent or null"
REASON_BAD_TIMESTAMP = "timestamp not an integer, decimal or integer text"


def _field_type(schema: Column, name: str) -> Column:
    """The schema_of_variant type of top-level field ``name``; '' when absent."""
    return F.regexp_extract(schema, f"[<, ]{name}: ([A-Z]+)", 1)


def parse_payload(text: Column) -> Column:
    """A payload text parsed to a VARIANT; null when it is not one JSON value."""
    return F.call_function("try_parse_json", text)


# The five fields read as text: a string unescaped, a number as written.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
FIELD_TEXT_SCHEMA = "userId string, eventId string, eventType string, pageId string, timestamp string"


def field_texts(text: Column) -> Column:
    """The five fields of a payload as text, in one struct.

    Only trusted once the payload's types are known; it is cheaper
    than reading each field out of the VARIANT with its own typed conversion.
    """
    return F.from_json(text, FIELD_TEXT_SCHEMA, STRICT_JSON)


def plain_parts(text: Column) -> Column:
    """A payload of the form ``PLAIN_EVENT`` cut at its quotes; null for all others."""
    return F.when(F.call_function("is_valid_utf8", text) & text.rlike(PLAIN_EVENT), F.split(text, '"'))


def plain_texts(parts: Column) -> Column:
    """What ``field_texts`` gives for a payload, from its ``plain_parts``."""
    texts = [parts[4 * n + 3].alias(name) for n, name in enumerate(TEXT_FIELDS)]
    return F.struct(*texts, F.btrim(parts[18], F.lit(":}")).alias("timestamp"))


def plain_event(parts: Column) -> Column:
    """What ``parsed_event`` gives for a payload, from its ``plain_parts``."""
    texts = plain_texts(parts)
    return F.struct(*[texts[name].alias(col) for name, col in TEXT_FIELDS.items()],
                    texts["timestamp"].cast("bigint").alias("ts_ms"), F.lit(None).cast("string").alias("reason"))


def variant_schema(parsed: Column) -> Column:
    """The type string of a parsed payload, such as ``OBJECT<userId: STRING>``."""
    return F.call_function("schema_of_variant", parsed)


def known_fields_schema(parsed: Column) -> Column:
    """Like ``variant_schema``, as if an object held only the five fields."""
    whole = variant_schema(parsed)
    fields = [F.concat(F.lit(f"{name}: "), variant_schema(F.variant_get(parsed, f"$.{name}", "variant")))
              for name in sorted(WIRE_FIELDS)]
    return F.when(whole.startswith("OBJECT<"), F.concat(F.lit("OBJECT<"), F.concat_ws(", ", *fields), F.lit(">"))).otherwise(whole)


def repeated_names_schema(text: Column, unknown_fields: bool = False) -> Column:
    """The type string of an object that repeats a name, its last fields first; null for other payloads.

    ``unknown_fields`` leaves out fields of other names.  A timestamp that cannot bind
    rejects the record even when a later one replaces it, so all are then given as BOOLEAN.
    """
    fields = F.map_entries(F.from_json(text, "map<string,variant>", STRICT_JSON))
    if unknown_fields:
        fields = F.filter(fields, lambda f: f["key"].isin(WIRE_FIELDS))

    def binds(field: Column) -> Column:
        ftype = F.regexp_extract(variant_schema(field["value"]), "^[A-Z]+", 0)
        return (field["key"] != "timestamp") | timestamp_field(ftype, F.try_variant_get(field["value"], "$", "string")).isNotNull()

    def typed(field: Column) -> Column:
        name = F.when(field["key"].isin(WIRE_FIELDS), field["key"]).otherwise(F.lit("?"))
        return F.concat(name, F.lit(": "), variant_schema(field["value"]))

    whole = F.concat(F.lit("OBJECT<"), F.array_join(F.reverse(F.transform(fields, typed)), ", "), F.lit(">"))
    return F.when(F.forall(fields, binds), whole).otherwise(F.regexp_replace(whole, r"timestamp: \w+(\(\d+,\d+\))?", "timestamp: BOOLEAN"))


def payload_schema(text: Column, parsed: Column, unknown_fields: bool = False) -> Column:
    """The type string that the binding rules are checked on; null when the text is not JSON."""
    once = (known_fields_schema if unknown_fields else variant_schema)(parsed)
    return F.when(parsed.isNotNull(), once).when(F.call_function("is_valid_utf8", text), repeated_names_schema(text, unknown_fields))


def number_as_written(text: Column, name: str) -> Column:
    """The last number of top-level field ``name`` as it stands in a flat object's text.

    Inside a string a quote is escaped, so a quoted name before a colon is a name.
    """
    return F.regexp_extract(text, rf'(?s)\A.*"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)


def timestamp_field(ftype: Column, value: Column) -> Column:
    """``ts_ms`` from the timestamp field's type and text, or null when it cannot bind."""
    plain = F.substring_index(value, ".", 1).try_cast("bigint")
    return (F.when((ftype == "") | (ftype == "VOID"), F.lit(0).cast("bigint"))
            .when(ftype == "BIGINT", value.try_cast("bigint"))
            .when(ftype.isin("DECIMAL", "DOUBLE"), F.when(value.rlike("[eE]"), value.try_cast("double").try_cast("bigint")).otherwise(plain))
            .when((ftype == "STRING") & value.rlike(INTEGER_TEXT), value.try_cast("bigint")))


def event_time(ts_ms: Column) -> Column:
    """Epoch milliseconds as an instant; null when no timestamp can hold it."""
    return F.when(ts_ms.between(-LAST_TIMESTAMP_MS, LAST_TIMESTAMP_MS), F.timestamp_millis(ts_ms))


def field_columns(text: Column, schema: Column, texts: Column) -> dict[str, Column]:
    """The four text fields of a payload, and its timestamp as ``_ts_text`` and ``_ts_type``.

    ``schema`` is that of ``payload_schema`` and ``texts`` are those of ``field_texts``.  The
    caller computes both once per row, as the rules read them many times.
    """
    # Reading a field as text rewrites numbers that are not integers, and -0, so those are taken from the payload.
    plain = schema == PLAIN_SCHEMA
    fractions = schema.contains(": DECIMAL") | schema.contains(": DOUBLE")

    def written(name: str) -> Column:
        fraction = fractions & _field_type(schema, name).isin("DECIMAL", "DOUBLE")
        zero = (texts[name] == "0") & (_field_type(schema, name) == "BIGINT")
        return F.when(plain, texts[name]).when(fraction | zero, number_as_written(text, name)).otherwise(texts[name])

    return {**{col: written(name) for name, col in TEXT_FIELDS.items()}, "_ts_text": written("timestamp"),
            "_ts_type": F.when(plain, F.lit("BIGINT")).otherwise(_field_type(schema, "timestamp"))}


def binding_columns(text: Column, schema: Column, user_id: Column, ts_text: Column, ts_type: Column) -> dict[str, Column]:
    """``ts_ms`` and ``reason`` (null for accepted payloads), from the columns of ``field_columns``.

    Checks are plain string searches on the schema where possible; the one regular
    expression validates the field names and types.
    """
    ts_ms = timestamp_field(ts_type, ts_text)
    nested = (F.locate("OBJECT<", schema, 2) > 0) | (F.locate("ARRAY<", schema, 1) > 0)
    reason = (F.when(text.isNull(), F.lit(REASON_NULL_VALUE))
              .when(~F.call_function("is_valid_utf8", text), F.lit(REASON_NOT_UTF8))
              .when(schema.isNull(), F.lit(REASON_NOT_JSON))
              .when(~schema.startswith("OBJECT<"), F.lit(REASON_NOT_OBJECT))
              .when(nested, F.lit(REASON_NESTED))
              .when((schema != PLAIN_SCHEMA) & ~schema.rlike(FLAT_EVENT_OBJECT), F.lit(REASON_UNKNOWN_FIELD))
              .when(user_id.isNull(), F.lit(REASON_NO_USER))
              .when(ts_ms.isNull(), F.lit(REASON_BAD_TIMESTAMP)))
    return {"ts_ms": ts_ms, "reason": reason}


def _once(columns: dict[str, Column], use: Callable[[Column], Column]) -> Column:
    """``use`` of a struct with the given columns, each of which is evaluated once however often ``use`` reads it."""
    return F.transform(F.array(F.struct(*[column.alias(name) for name, column in columns.items()])), use)[0]


def parsed_event(text: Column, unknown_fields: bool = False) -> Column:
    """A payload's text fields, ``ts_ms`` and ``reason`` (null when it binds) in one struct.

    ``unknown_fields`` ignores fields of other names, whatever they hold.
    """
    def bound(typed: Column, fields: Column) -> Column:
        binding = binding_columns(typed["text"], typed["schema"], fields["user_id"], fields["_ts_text"], fields["_ts_type"])
        return F.struct(*[fields[col].alias(col) for col in TEXT_FIELDS.values()], *[column.alias(name) for name, column in binding.items()])

    def read(typed: Column) -> Column:
        return _once(field_columns(typed["text"], typed["schema"], typed["texts"]), lambda fields: bound(typed, fields))

    def typed(parsed: Column) -> Column:
        schema = payload_schema(parsed["text"], parsed["value"], unknown_fields)
        return _once({"text": parsed["text"], "schema": schema, "texts": field_texts(parsed["text"])}, read)

    return _once({"text": text, "value": parse_payload(text)}, typed)


def payload_text(value: Column) -> Column:
    """A Kafka value (binary) as text; invalid UTF-8 is kept for the validity check."""
    return value.cast("string")


def encode_json(user_id: Column, event_id: Column, event_type: Column, page_id: Column, ts_ms: Column) -> Column:
    """The producer's JSON text of an event: five names in order, no white space.

    Strings are escaped as JSON requires (quote, backslash, control characters as
    ``\\n \\r \\t \\b \\f`` or ``\\u00xx`` with lower-case hex); all other
    characters, ``/`` and non-ASCII included, are written as they are.  Null
    fields are written as ``null``.
    """
    encoded = F.to_json(
        F.struct(user_id.alias("userId"), event_id.alias("eventId"), event_type.alias("eventType"),
                 page_id.alias("pageId"), ts_ms.cast("bigint").alias("timestamp")),
        {"ignoreNullFields": "false"})
    return lower_hex_escapes(encoded)


# A \u00XX escape written by to_json, preceded by an even number of backslashes
# (so the backslash starts an escape rather than ending an escaped backslash).
_UPPER_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\u00([01])([A-F])"


def lower_hex_escapes(json_text: Column) -> Column:
    """Rewrite upper-case hex digits of ``\\u00XX`` escapes in ``json_text``."""
    fixed = json_text
    for letter in "ABCDEF":
        fixed = F.regexp_replace(fixed, _UPPER_HEX_ESCAPE.replace("[A-F]", letter),
                                 F.lit("$1\\\\u00$2" + letter.lower()))
    has_upper = json_text.rlike(r"\\u00[01][A-F]")
    return F.when(has_upper, fixed).otherwise(json_text)
