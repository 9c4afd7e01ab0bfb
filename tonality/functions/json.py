"""Column expressions that read post and notice JSON exactly.

Payloads are parsed once with ``from_json`` against a schema whose top-level
fields are all ``VARIANT``.  A variant keeps the JSON type of each value, so
the helpers below can tell an integer id from a quoted or fractional one, and
a string text from a boolean, without a second parse.  Because no field can
fail to convert, the corrupt-record column is set only by real syntax errors.

Standard JSON is enforced: single quotes, unquoted control characters,
leading zeros and ``NaN`` are syntax errors.  The streaming parser stops at
the end of the first value, so trailing content (two objects back to back,
a word after the object) is caught separately: the payload wrapped as
``[payload,0]`` must be an array of exactly two elements, and as
``[payload]`` of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Top-level keys the jobs read.  Every one is a VARIANT so that type checks
# happen here and not in the parser.
TOP_LEVEL_FIELDS = (
    "id",
    "lang",
    "text",
    "id_str",
    "created_at",
    "user",
    "entities",
    "retweeted_status",
    "delete",
    "limit",
    "scrub_geo",
    "warning",
)

NOTICE_KINDS = ("delete", "limit", "scrub_geo", "warning")

PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# Variant type names that mean "a JSON integer that fits in 64 bits".
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Post times look like "Mon Mar 02 10:11:12 +0000 2026".
_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def status_schema(fields=TOP_LEVEL_FIELDS) -> str:
    return ", ".join(f"`{f}` VARIANT" for f in fields) + f", `{CORRUPT}` STRING"


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, after telling its session that an object inside a payload may
    repeat a key; without that the whole payload would count as damaged."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def decode_utf8(col: Column) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def parse_object(payload: Column, fields=TOP_LEVEL_FIELDS) -> Column:
    """``from_json`` of the payload into a struct of VARIANT fields."""
    return F.from_json(payload, status_schema(fields), PARSE_OPTIONS)


def is_one_object(payload: Column, parsed: Column) -> Column:
    """True when the payload, apart from JSON whitespace, is exactly one object.

    ``parsed`` is the struct returned by :func:`parse_object` for the same
    payload.  A null payload is not an object.
    """
    leading = F.regexp_extract(payload, r"^[ \t\n\r]*(.)", 1)
    double = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]")))
    single = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]")))
    return F.coalesce(
        (leading == F.lit("{")) & parsed[CORRUPT].isNull() & (double == F.lit(2)) & (single == F.lit(1)),
        F.lit(False),
    )


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_integer(v: Column) -> Column:
    """The value as BIGINT when it is a JSON integer in signed 64-bit range."""
    return F.when(variant_type(v).isin(*_INTEGER_TYPES), v.cast("bigint"))


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(variant_type(v) == F.lit("STRING"), v.cast("string"))


def json_text(v: Column, payload: Column, key: str) -> Column:
    """A JSON string as is, or a JSON number as its literal; else null.

    Parsing keeps a fraction's value but not how it was written (``5.10``), so
    its literal is looked up in the payload: the last number of equal value
    that follows ``key``.
    """
    t = variant_type(v)
    value = v.try_cast("double")
    written = F.regexp_extract_all(payload, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    literal = F.element_at(F.filter(written, lambda w: w.try_cast("double") == value), -1)
    return F.when(t.isin("STRING", *_INTEGER_TYPES), v.cast("string")).when(
        t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.coalesce(literal, v.cast("string"))
    )


def path_integer(v: Column, path: str) -> Column:
    return json_integer(F.try_variant_get(v, path, "variant"))


def path_string(v: Column, path: str) -> Column:
    return json_string(F.try_variant_get(v, path, "variant"))


def path_variant(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def parse_post_time(s: Column) -> Column:
    """Read 'Www Mmm dd HH:mm:ss +0000 yyyy' as a UTC timestamp, else null.

    The weekday must agree with the date.  The check works on epoch days, so
    it does not depend on the session time zone.
    """
    ts = F.try_to_timestamp(F.substring(s, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy"))
    epoch_day = F.floor(F.unix_seconds(ts) / F.lit(86400))
    # 1970-01-01 was a Thursday, index 3 in the list below.
    weekday = F.element_at(F.array(*[F.lit(d) for d in _WEEKDAYS]), F.pmod(epoch_day + 3, F.lit(7)).cast("int") + 1)
    exact = F.regexp_like(
        s, F.lit(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")
    )
    return F.when(exact & (weekday == F.substring(s, 1, 3)), ts)
