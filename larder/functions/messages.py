"""Column expressions for message envelopes.

An envelope is one published message: ``message`` holds the payload bytes and
``timestamp`` the publish time in epoch milliseconds (UTC). Payloads are flat
records written either as JSON objects or as Python ``repr`` text of a dict
(single quotes, ``None``, ``True``, ``False``). Everything here is a built-in
Spark expression, so decoding stays inside the JVM and runs per partition with
no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

ENVELOPE_SCHEMA = StructType(
    [StructField("message", BinaryType()), StructField("timestamp", LongType())]
)

# Field names carried by the two message streams, in output order.
ITEM_FIELDS = ("id", "order_id", "sku")
ORDER_FIELDS = (
    "id",
    "customer_id",
    "store_id",
    "ordered_at",
    "subtotal",
    "tax_paid",
    "order_total",
)

# Reader options for payload text: single quotes are accepted, and a backslash may
# escape any character (Python writes ``\'`` inside single-quoted strings).
_RECORD_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}

# One token of payload text: a quoted string (possibly cut off at the end of
# the text) or a run of characters outside any string. The quantifiers never give
# characters back, so strings of any length are matched without deep recursion.
_TOKEN = r"""('(?:[^'\\]++|\\.)*+'?|"(?:[^"\\]++|\\.)*+"?|[^'"]++)"""
# Python forms outside strings that JSON lacks: a bare key, a comma before a
# closing bracket.
_BARE_KEY = r"([{,]\s*)(None|True|False|-?[0-9]+(?:\.[0-9]+)?(?:e[-+]?[0-9]+)?)(\s*:)"
_LAST_COMMA = r",\s*([)}\]])"
# Follows the record while it is parsed, to show that nothing else did.
_END = "_end_of_record"
# A ``\xNN`` escape preceded by an even number of backslashes.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
# One part of a string: a character written as ``\UNNNNNNNN``, any other escape, or
# plain text. JSON escapes cannot name characters beyond U+FFFF by number.
_LONG_ESCAPE = r"\\U(?:000[1-9a-fA-F]|0010)[0-9a-fA-F]{4}"
_STRING_PART = rf"(?s)({_LONG_ESCAPE}|\\.|[^\\]++|\\)"

# Forms that Python writes and JSON has no like of. A set or tuple here holds no
# dict, so it has no colon outside its strings; a tuple may hold others.
_CLOSED_STRING = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_FLAT = rf"(?:[^'\":(){{}}\[\]]++|{_CLOSED_STRING})"
_TUPLE = rf"\((?:{_FLAT}|\((?:{_FLAT}|\({_FLAT}*+\))*+\))*+\)"
_SET = rf"\{{(?:{_FLAT}|{_TUPLE})++\}}"
_COMPLEX = r"\(?[-+]?[0-9][-+0-9.e]*j\)?"
_PYTHON_TOKEN = rf"(?s)({_SET}|\([-+0-9.e]++j\)|{_TUPLE}(?=\s*+:)|[bB]?{_CLOSED_STRING}|[^'\"{{(bB]++|.)"
_NOT_FINITE = r"(?<![\w.])-?(?:nan|inf)\b"

# A number of a parsed record that was not written as a whole one.
_FRACTION = r"""^(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")$"""
_BARE_NUMBER = r"(?<![\w.+-])(-?[0-9][-+0-9.eE]*)"

_WHOLE_NUMBER = r"^-?[0-9]+\z"
_ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    """Instant that many milliseconds after the epoch; milliseconds are kept."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def bytes_to_text(col: Column | str, strict: bool = True) -> Column:
    """Payload bytes as UTF-8 text.

    With ``strict`` an invalid byte sequence fails the job; otherwise the text
    is NULL for such rows.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.validate_utf8(text) if strict else F.try_validate_utf8(text)


def python_literals_to_json(text: Column) -> Column:
    """Rewrite Python literals outside quoted strings into JSON.

    ``None``, ``True`` and ``False`` become ``null``, ``true`` and ``false``, or
    text when they are keys, as do number keys; tuples become lists, and a comma
    before a closing bracket goes. ``\\xNN`` escapes inside strings become
    ``\\u00NN``, and ``\\UNNNNNNNN`` the character itself. Text without any of those
    is returned untouched, so JSON payloads and the common Python payloads skip the
    tokenizing path entirely.
    """
    needs_rewrite = (
        text.contains("None")
        | text.contains("True")
        | text.contains("False")
        | text.contains("\\x")
        | text.contains("\\U")
        | text.contains("(")
        | text.rlike(_BARE_KEY)
        | text.rlike(_LAST_COMMA)
    )
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 1)

    def character(part: Column) -> Column:
        return F.when(
            part.rlike(f"^{_LONG_ESCAPE}$"), F.decode(F.unhex(F.substring(part, 3, 8)), "UTF-32")
        ).otherwise(part)

    def fix(token: Column) -> Column:
        quoted = token.startswith("'") | token.startswith('"')
        bare = F.regexp_replace(token, _BARE_KEY, '$1"$2"$3')
        bare = F.translate(F.regexp_replace(bare, _LAST_COMMA, "$1"), "()", "[]")
        bare = F.regexp_replace(bare, r"\bNone\b", "null")
        bare = F.regexp_replace(bare, r"\bTrue\b", "true")
        bare = F.regexp_replace(bare, r"\bFalse\b", "false")
        escaped = F.regexp_replace(token, _HEX_ESCAPE, r"$1\\u00$2")
        parts = F.regexp_extract_all(escaped, F.lit(_STRING_PART), 1)
        whole = F.when(token.contains("\\U"), F.array_join(F.transform(parts, character), "")).otherwise(escaped)
        return F.when(quoted, whole).otherwise(bare)

    return F.when(needs_rewrite, F.array_join(F.transform(tokens, fix), "")).otherwise(
        text
    )


def rare_python_literals(text: Column) -> Column:
    """Rewrite Python forms that ``python_literals_to_json`` leaves as they are.

    Sets, complex numbers, ``nan`` and ``inf`` become ``None``, and tuples used as
    keys some text. Bytes become strings, digits lose the underscores between them,
    and tabs inside strings are escaped.
    """

    def fix(token: Column) -> Column:
        bare = F.regexp_replace(token, _COMPLEX, "None")
        bare = F.regexp_replace(bare, _NOT_FINITE + r"(?=\s*:)", "'number'")
        bare = F.regexp_replace(bare, _NOT_FINITE, "None")
        bare = F.regexp_replace(bare, r"(?<=[0-9])_(?=[0-9])", "")
        string = F.replace(F.ltrim(token, F.lit("bB")), F.lit("\t"), F.lit("\\t"))
        whole = F.length(token) > 1
        return (
            F.when(whole & token.startswith("{"), F.lit("None"))
            .when(whole & token.startswith("("), F.when(token.rlike(f"^{_COMPLEX}$"), F.lit("None")).otherwise(F.lit("'tuple'")))
            .when(token.rlike("""^[bB]?['"]"""), string)
            .otherwise(bare)
        )

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_PYTHON_TOKEN), 1), fix), "")


def numbers_as_text(json_text: Column) -> Column:
    """Put the numbers of a record in quotes, which keeps every digit as written."""
    tokens = F.regexp_extract_all(json_text, F.lit(_TOKEN), 1)
    quoted = lambda t: t.startswith("'") | t.startswith('"')
    return F.array_join(
        F.transform(tokens, lambda t: F.when(quoted(t), t).otherwise(F.regexp_replace(t, _BARE_NUMBER, '"$1"'))), ""
    )


def parse_record(json_text: Column, fields: Sequence[str], as_variant: bool = False) -> Column:
    """Parse record text (JSON, after ``python_literals_to_json``) into a
    struct with one field per name; NULL unless the text is exactly one record.

    Fields are text by default: strings as written, numbers and booleans as
    their JSON literal, objects and lists as JSON text. With ``as_variant``
    each field keeps its JSON type instead.
    """
    kind = VariantType() if as_variant else StringType()
    schema = StructType([StructField(f, kind) for f in [*fields, _END]])
    listed = F.from_json(
        F.concat(F.lit("["), json_text, F.lit(f',{{"{_END}":1}}]')), ArrayType(schema), _RECORD_OPTIONS
    )
    # Text after the record would stand before the end mark, or cut it off.
    alone = (F.size(listed) == 2) & F.get(listed, F.lit(1))[_END].isNotNull()
    return F.when(alone, F.get(listed, F.lit(0)))


def is_record(text: Column, parsed: Column) -> Column:
    """True when the text is one whole JSON object or dict literal."""
    # Only text that does not end in "}" is trimmed before the test.
    closed = text.endswith("}") | F.btrim(text, F.lit(" \t\r\n")).endswith("}")
    return text.isNotNull() & parsed.isNotNull() & closed


def _is_container(json_text: Column, field: str) -> Column:
    """True when the record's value for ``field`` is an object or a list."""
    kind = F.schema_of_variant(parse_record(json_text, [field], as_variant=True)[field])
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def scalar_text(raw: Column, json_text: Column, field: str) -> Column:
    """A record value as text: strings as written, numbers and booleans as
    their JSON literal; NULL for a missing key, null, an object or a list.

    ``raw`` is the field as parsed to text. Only a value starting with ``{``
    or ``[`` can be an object or a list, so only those rows parse the record
    again to learn the value's JSON type. A value that looks like a fraction is read
    again too, since parsing rounds numbers.
    """
    first = F.substring(raw, 1, 1)
    return (
        F.when((first == "{") | (first == "["), F.when(~_is_container(json_text, field), raw))
        .when(raw.rlike(_FRACTION), parse_record(numbers_as_text(json_text), [field])[field])
        .otherwise(raw)
    )


def whole_number(text: Column) -> Column:
    """Digits with an optional minus as BIGINT; anything else is NULL."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def iso_utc_timestamp(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` (or a space for ``T``) read as UTC, else NULL.

    The zone is written into the text before parsing, so the result does not
    depend on the session time zone.
    """
    return F.when(
        text.rlike(_ISO_SECONDS),
        F.try_to_timestamp(
            F.concat(F.translate(text, " ", "T"), F.lit("Z")),
            F.lit("yyyy-MM-dd'T'HH:mm:ssX"),
        ),
    )


def decoded_fields(
    df: DataFrame,
    fields: Sequence[str],
    message_col: str = "message",
    strict: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each envelope, keeping the ``keep`` columns and adding:

    ``_text`` (the payload as text), ``_is_record``, and per field ``f`` the
    parsed value ``_r_f`` (text; NULL when the key is missing or null, or the
    text is not a record) and its scalar text ``_s_f`` (see ``scalar_text``).

    Each step is its own projection over named columns. The result passes
    through ``inline``, which later filters cannot cross, so a filter on a decoded
    field reads that field instead of parsing the payload again.
    """
    keep = list(keep)
    payload = F.col(message_col)
    is_bytes = isinstance(df.schema[message_col].dataType, BinaryType)
    text = bytes_to_text(payload, strict=strict) if is_bytes else payload
    d = df.select(*keep, text.alias("_text"))
    d = d.select("*", python_literals_to_json(F.col("_text")).alias("_json"))
    d = d.select("*", parse_record(F.col("_json"), fields).alias("_record"))
    # Only text that could not be read is searched for rare forms and read again.
    unread = F.col("_record").isNull() & F.btrim("_text", F.lit(" \t\r\n")).endswith("}")
    rewritten = python_literals_to_json(rare_python_literals(F.col("_text")))
    d = d.select(*keep, "_text", "_record", unread.alias("_unread"), F.when(unread, rewritten).otherwise(F.col("_json")).alias("_json"))
    again = F.when(F.col("_unread"), parse_record(F.col("_json"), fields)).otherwise(F.col("_record"))
    d = d.select(*keep, "_text", "_json", again.alias("_record"))
    d = d.select("*", is_record(F.col("_text"), F.col("_record")).alias("_is_record"))
    d = d.select(
        *keep,
        "_text",
        "_json",
        "_is_record",
        *[F.when(F.col("_is_record"), F.col("_record")[f]).alias(f"_r_{f}") for f in fields],
    )
    d = d.select(
        "*", *[scalar_text(F.col(f"_r_{f}"), F.col("_json"), f).alias(f"_s_{f}") for f in fields]
    )
    return d.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in d.columns]))))


def extract_json_scalars(df: DataFrame, column: str, fields: Sequence[str]) -> DataFrame:
    """``df`` with one text column per field, read from the record text in
    ``column`` (see ``scalar_text``); all NULL when the text is not a record."""
    d = decoded_fields(df.withColumn("_payload", F.col(column)), fields, "_payload", keep=df.columns)
    return d.select(*df.columns, *[F.col(f"_s_{f}").alias(f) for f in fields])


def encode_messages(
    df: DataFrame, fields: Sequence[str], event_time_col: str
) -> DataFrame:
    """Turn rows back into envelopes: a UTF-8 JSON object holding every field
    (a NULL value is written as JSON ``null``, never left out) and the event
    time as epoch milliseconds."""
    payload = F.to_json(
        F.struct(*[F.col(f).cast("string").alias(f) for f in fields]),
        {"ignoreNullFields": "false"},
    )
    return df.select(
        F.encode(payload, "UTF-8").alias("message"),
        F.unix_millis(F.col(event_time_col)).alias("timestamp"),
    )
