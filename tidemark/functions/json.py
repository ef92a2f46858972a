"""Parsing of JSON message text into typed columns.

Every scalar is read as text first and cast afterwards, because producers
write the same field as a number in one message and as a quoted string in
the next.  Parsing happens in one projection so each message is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

ROW_MAP = T.MapType(T.StringType(), T.StringType())

# Layout of a change envelope as the capture tool writes it.
ENVELOPE_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("es", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("isDdl", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("pkNames", T.ArrayType(T.StringType())),
    T.StructField("mysqlType", ROW_MAP),
    T.StructField("data", T.ArrayType(ROW_MAP)),
    T.StructField("old", T.ArrayType(ROW_MAP)),
])


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """The schema plus a text column that receives unparseable input."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_object(value: Column, schema: T.StructType) -> Column:
    """``from_json`` in permissive mode, keeping bad text in ``_corrupt_record``."""
    return F.from_json(value, with_corrupt_column(schema),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def with_parsed(df: DataFrame, value: str, schema: T.StructType, alias: str) -> DataFrame:
    """Add the parsed struct of ``value`` as column ``alias``, parsing each message once.

    The struct comes out of a one-element ``inline`` generator.  A filter on
    the parsed fields (such as dropping rejects) therefore stays above the
    generator; over a plain projection Catalyst would push it down and copy
    ``from_json`` into the filter, parsing every message two or three times.
    """
    parsed = F.struct(parse_object(F.col(value), schema).alias(alias))
    return df.select("*", F.inline(F.array(parsed)))


def object_reject_reason(value: Column, parsed: Column) -> Column:
    """Why a message is not a usable JSON object, or null when it is.

    ``null`` for a null value, ``empty`` for the empty string, ``malformed``
    for text that is not one complete JSON object.  A field of an unexpected
    type (an object where a list is declared, say) also flags the parse; such
    a message is still an object, kept with that field null, which a
    strict parse without a schema confirms for those rare rows only.
    """
    trimmed = F.btrim(value, F.lit(" \t\r\n"))
    # The parser stops at the end of the first object.  In a list the message must be followed by its own hash,
    # which text that closes the list early can't contain.
    mark = F.xxhash64(value).cast("string")
    alone = F.coalesce(F.get_json_object(F.concat(F.lit("["), value, F.lit(","), mark, F.lit("]")), "$[1]") == mark,
                       F.lit(False))
    complete = trimmed.startswith("{") & trimmed.endswith("}") & alone
    flagged = parsed[CORRUPT].isNotNull()
    return (F.when(value.isNull(), F.lit("null"))
            .when(value == "", F.lit("empty"))
            .when(parsed.isNull() | ~complete, F.lit("malformed"))
            .when(flagged & F.try_parse_json(value).isNull(), F.lit("malformed")))


def digits_to_bigint(text: Column) -> Column:
    """A JSON number or quoted digits as BIGINT; anything else (or overflow) is null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(T.LongType()))


def text_to_boolean(text: Column) -> Column:
    """``true``/``false`` (JSON boolean or its text) as BOOLEAN, else null."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def boolean_text(text: Column) -> Column:
    """The flag as the text ``true`` or ``false``; null when it is neither."""
    return F.when(text.isin("true", "false"), text)
