"""JSON message decoding as native column expressions.

A message is read once into a VARIANT; every field reader then inspects the
JSON type of one field (``schema_of_variant``) and converts it.  Nothing here
runs Python per row, so decoding stays inside whole-stage code generation.

Readers come in three strengths:

* strict  - only the declared JSON type fills the column (``read_long`` ...),
* loose   - numbers given as text, or with a fraction where an integer is
  declared, are coerced (``coerce_long`` ...),
* checked - the strict-mode status of a field: absent, null, readable or bad.

Every reader takes the field's VARIANT and, optionally, its precomputed JSON
kind (see ``with_fields``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_SPACE = " \t\n\r"
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DIGITS_TEXT = r"^[0-9]+\z"
BASE64_TEXT = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# What stands before the next number of a JSON text, whole strings included, and the number.
NEXT_NUMBER = (r'\G((?:[^"0-9-]*+"[^"\\]*+(?:\\.[^"\\]*+)*+")*+[^"0-9-]*+)'
               r'(-?[0-9][0-9.eE+-]*+)')

END_MARK = "end of message"

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(value: Column | str) -> Column:
    """The message text without leading and trailing JSON white space."""
    return F.trim(_col(value), F.lit(JSON_SPACE))


def parse_object(value: Column | str) -> Column:
    """VARIANT of a message whose trimmed text is one JSON object, else NULL.

    The parser stops after the first value it reads.  So the text is parsed as the first
    element of a list that a marker ends: only one whole value leaves the marker in second
    place and nothing behind it.
    """
    t = trimmed(value)
    listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{END_MARK}"]')))

    def single(v: Column) -> Column:
        whole = ((F.try_variant_get(v, "$[1]", "string") == END_MARK)
                 & F.try_variant_get(v, "$[2]", "variant").isNull())
        return F.when(whole, F.try_variant_get(v, "$[0]", "variant"))

    return F.when(t.startswith("{"), F.get(F.transform(F.array(listed), single), F.lit(0)))


def with_fields(df: DataFrame, names: list[str], obj: str = "obj") -> DataFrame:
    """Add ``f_<name>``, the raw VARIANT of each field, and ``k_<name>``, its JSON kind.

    Kinds are their own projection, so each is computed once per message however
    many reader branches test it.
    """
    df = df.withColumns({f"f_{n}": field(F.col(obj), n) for n in names})
    return df.withColumns({f"k_{n}": kind(F.col(f"f_{n}")) for n in names})


def read(reader, name: str) -> Column:
    """Apply a field reader to the ``f_<name>`` / ``k_<name>`` columns of ``with_fields``."""
    return reader(F.col(f"f_{name}"), F.col(f"k_{name}"))


def with_object(df: DataFrame, value: str = "value", out: str = "obj",
                readable_only: bool = False) -> DataFrame:
    """Add ``out``, the parsed object of each message (NULL when it is not one JSON
    object); with ``readable_only``, keep only the messages that are.

    The parse runs inside a one-element generator.  A filter on a projected parse
    would be pushed under the projection by the optimizer and parse every message
    twice; filters do not pass a generator, so each message is parsed once.

    Of a repeated field the last counts.  Only the session can tell Spark's parser so, and it
    must still do so when the result is computed; the setting is therefore left in place.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.select("*", F.explode_outer(F.array(parse_object(value))).alias(out))
    return parsed.where(F.col(out).isNotNull()) if readable_only else parsed


def quarantine_reason(value: Column | str, obj: Column | None = None) -> Column:
    """'empty' or 'malformed' for a message that is not one JSON object, else NULL.

    ``obj`` is the message's parsed object when it is already at hand.
    """
    t = trimmed(value)
    parsed = parse_object(value) if obj is None else obj
    return F.when(t == "", F.lit("empty")).when(parsed.isNull(), F.lit("malformed"))


def field(obj: Column, name: str) -> Column:
    """The raw VARIANT of field ``name``, matched by exact name; SQL NULL when absent."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(obj, f"$['{escaped}']", "variant")


def kind(v: Column) -> Column:
    """JSON type of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (null),
    OBJECT<...> or ARRAY<...>; NULL when the value is absent."""
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def is_integer(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS)


def is_number(k: Column) -> Column:
    return is_integer(k) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def is_string(k: Column) -> Column:
    return k == "STRING"


def is_null(k: Column) -> Column:
    return k == "VOID"


def is_object(k: Column) -> Column:
    return k.startswith("OBJECT")


def is_array(k: Column) -> Column:
    return k.startswith("ARRAY")


def json_type(v: Column) -> Column:
    """JSON Schema's name for the type of a VARIANT; a number with a whole value is an
    ``integer``, however it is spelled."""
    k = kind(v)
    value = F.try_variant_get(v, "$", "double")
    whole = (F.when(k.startswith("DECIMAL"), _text(v).rlike(r"^-?[0-9]+(\.0*)?\z"))
             .otherwise(value == F.rint(value)))
    return (F.when(is_null(k), "null").when(is_string(k), "string").when(k == "BOOLEAN", "boolean")
            .when(is_object(k), "object").when(is_array(k), "array")
            .when(is_integer(k), "integer")
            .when(is_number(k), F.when(whole, "integer").otherwise("number")))


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _numeric_text(v: Column, k: Column) -> Column:
    t = _text(v)
    return F.when(is_string(k) & t.rlike(NUMERIC_TEXT), t)


# strict readers ---------------------------------------------------------

def read_long(v: Column, k: Column | None = None) -> Column:
    """A JSON integer as BIGINT; any other type gives NULL."""
    k = kind(v) if k is None else k
    return F.when(is_integer(k), F.try_variant_get(v, "$", "bigint"))


def read_int(v: Column, k: Column | None = None) -> Column:
    k = kind(v) if k is None else k
    return F.when(is_integer(k), F.try_variant_get(v, "$", "int"))


def read_double(v: Column, k: Column | None = None) -> Column:
    """A JSON number as DOUBLE; text and other types give NULL."""
    k = kind(v) if k is None else k
    return F.when(is_number(k), F.try_variant_get(v, "$", "double"))


def read_string(v: Column, k: Column | None = None) -> Column:
    """A JSON string verbatim; other types give NULL."""
    k = kind(v) if k is None else k
    return F.when(is_string(k), _text(v))


def read_base64(v: Column, k: Column | None = None) -> Column:
    """Bytes of a JSON string holding padded base64; NULL when it is not valid base64."""
    s = read_string(v, k)
    return F.when(s.rlike(BASE64_TEXT), F.try_to_binary(s, F.lit("base64")))


# loose readers ----------------------------------------------------------

def coerce_double(v: Column, k: Column | None = None) -> Column:
    """A JSON number, or text holding a decimal number, as DOUBLE; else NULL."""
    k = kind(v) if k is None else k
    return (F.when(is_number(k), F.try_variant_get(v, "$", "double"))
            .when(is_string(k), _numeric_text(v, k).try_cast("double")))


def coerce_long(v: Column, k: Column | None = None) -> Column:
    """A JSON integer as is; a number with a fraction, or numeric text, truncated toward zero."""
    k = kind(v) if k is None else k
    as_decimal = F.when(is_number(k) & ~is_integer(k) & (k != "DOUBLE"),
                        F.try_variant_get(v, "$", "decimal(38,18)"))
    return (F.when(is_integer(k), F.try_variant_get(v, "$", "bigint"))
            .when(k == "DOUBLE", F.try_variant_get(v, "$", "double").try_cast("bigint"))
            .when(is_number(k), as_decimal.try_cast("bigint"))
            .when(is_string(k), _whole_part(_numeric_text(v, k)).try_cast("bigint")))


def _whole_part(number: Column) -> Column:
    """Decimal text without its fraction; a number that starts with the point has whole part 0."""
    whole = F.regexp_replace(number, r"\.[0-9]*\z", "")
    return F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)


def coerce_int(v: Column, k: Column | None = None) -> Column:
    return coerce_long(v, k).try_cast("int")


def coerce_string(v: Column, k: Column | None = None, text: Column | None = None) -> Column:
    """A JSON string verbatim; a number gives its JSON text; other types give NULL.

    A VARIANT keeps a number's value, not its spelling (``10.50``, ``1e3``); ``text`` is the
    field as the message spells it (see ``field_text``).
    """
    k = kind(v) if k is None else k
    return (F.when(is_string(k), _text(v))
            .when(is_number(k), F.to_json(v) if text is None else text))


def field_text(message: Column | str, name: str) -> Column:
    """Field ``name`` of a JSON object message as text, numbers as the message spells them.

    Spark spells numbers anew when it reads them as text, so they are put in quotes first.
    """
    quoted = F.regexp_replace(message, NEXT_NUMBER, '$1"$2"')
    return F.from_json(quoted, T.StructType([T.StructField(name, T.StringType())]))[name]


def long_or_digits(v: Column, k: Column | None = None) -> Column:
    """A JSON integer, or text of digits only, as BIGINT; else NULL."""
    k = kind(v) if k is None else k
    t = _text(v)
    return (F.when(is_integer(k), F.try_variant_get(v, "$", "bigint"))
            .when(is_string(k) & t.rlike(DIGITS_TEXT), t.try_cast("bigint")))


# checked readers --------------------------------------------------------

def field_status(v: Column, decoded: Column, k: Column | None = None) -> Column:
    """'missing' for an absent field, 'null' for an explicit null, 'bad' when the
    value cannot be read, else 'ok'."""
    k = kind(v) if k is None else k
    return (F.when(v.isNull(), F.lit("missing"))
            .when(is_null(k), F.lit("null"))
            .when(decoded.isNull(), F.lit("bad"))
            .otherwise(F.lit("ok")))
