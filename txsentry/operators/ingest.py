"""Decoding, event time and the amount rule: the scoring half of ingest.

All functions are projections, so they run unchanged on batch tables and
on streaming DataFrames, and Catalyst fuses them into one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.config import AMOUNT_THRESHOLD
from txsentry.functions.time import epoch_millis_to_event_time, utc_date
from txsentry.schemas import TRANSACTION_BODY, TRANSACTION_FIELDS

_CORRUPT = "_corrupt_body"

# Reader options for message bodies. Naming the corrupt-record column keeps
# Catalyst from pruning the parse down to the requested fields, which would
# hide type errors in the other fields.
JSON_BODY_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
}

# Writer options for message bodies: nulls are written as JSON null.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}

# Key of the object that closes the list a body is parsed in.
_END = "_end_of_body"


def parse_objects(value: Column, body_type: str) -> Column:
    """UTF-8 JSON bytes to a struct: ``objects`` (the body and a closing object) and the corrupt-record text.

    The JSON reader stops after the first object and ignores what follows, so
    the body is parsed as an item of a list that goes on behind it. Text after
    the body breaks the list, changes its length, or closes it early, and then
    the closing object is missing.
    """
    listed = F.concat(F.lit('{"objects":['), value.cast("string"), F.lit(f',{{"{_END}":"1"}}]}}'))
    return F.from_json(listed, f"objects array<{body_type}>, {_CORRUPT} string", JSON_BODY_OPTIONS)


def one_object(objects: Column) -> Column:
    """Whether a parsed list holds exactly one body before its closing object."""
    return (F.size(objects) == 2) & objects[1][_END].isNotNull()


_BODY_TYPE = T.StructType([*TRANSACTION_BODY, T.StructField(_END, T.StringType())]).simpleString()


def _is_corrupt(value: Column, parsed: Column) -> Column:
    """Whether a body that is neither null nor blank is anything but one object with fields of the right types."""
    is_object = one_object(parsed["objects"]) & parsed["objects"][0].isNotNull()
    blank = F.coalesce(F.trim(value.cast("string")) == "", F.lit(True))
    return ~blank & (parsed[_CORRUPT].isNotNull() | ~F.coalesce(is_object, F.lit(False)))


def decode_transactions(messages: DataFrame, value: str = "value", arrival: str = "timestamp") -> DataFrame:
    """Decode topic messages into typed transactions, one row out per row in.

    The topic's own ``timestamp`` (broker arrival time) becomes ``arrival`` so it
    cannot be confused with the body's event-time ``timestamp``. A body that is
    not exactly one JSON object gives all-null fields; a field of the wrong type
    is null on its own. Either way ``corrupt`` is true. Null, empty and ``{}``
    bodies are all null but not corrupt.
    """
    body = "_body"
    passthrough = [c for c in messages.columns if c not in (arrival, value)]
    # The parsed struct comes out of a one-element explode. Catalyst pushes a
    # filter through a projection by inlining the projected expression, so a
    # filter on three decoded fields placed after a plain projection would
    # parse each body three more times; it cannot push a filter on generated
    # columns below the generator, so every body is parsed exactly once.
    parsed = messages.select(
        *passthrough,
        F.col(arrival).alias("arrival"),
        F.col(value).alias("value"),
        F.explode(F.array(parse_objects(F.col(value), _BODY_TYPE))).alias(body),
    )
    objects = F.col(body)["objects"]
    return parsed.select(
        *passthrough,
        "arrival",
        "value",
        *[F.when(one_object(objects), objects[0][f]).alias(f) for f in TRANSACTION_FIELDS],
        _is_corrupt(F.col("value"), F.col(body)).alias("corrupt"),
    )


def event_time(millis: Column) -> Column:
    """Event time of a message: epoch milliseconds truncated to whole seconds."""
    return epoch_millis_to_event_time(millis)


def with_event_time(df: DataFrame, millis: str = "timestamp") -> DataFrame:
    """Add ``event_time`` (whole seconds, null when out of range) and its UTC ``event_date``."""
    return df.withColumn("event_time", event_time(F.col(millis))).withColumn(
        "event_date", utc_date(F.col("event_time"))
    )


def suspicious(amount: Column, threshold: float = AMOUNT_THRESHOLD) -> Column:
    """The amount rule: strictly above the threshold; null is false, NaN and +Infinity are true."""
    return F.coalesce(amount > F.lit(float(threshold)), F.lit(False))


def flag_suspicious(df: DataFrame, threshold: float = AMOUNT_THRESHOLD, amount: str = "amount") -> DataFrame:
    """Add ``is_suspicious_rule``; currency is ignored and no row is dropped."""
    return df.withColumn("is_suspicious_rule", suspicious(F.col(amount), threshold))


def score_messages(messages: DataFrame, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Decode, derive event time and flag: the scored form every sink starts from."""
    return flag_suspicious(with_event_time(decode_transactions(messages)), threshold)


def encode_body(*fields: str) -> Column:
    """The seven body fields as UTF-8 JSON bytes, nulls written as JSON null."""
    names = fields or TRANSACTION_FIELDS
    text = F.to_json(F.struct(*[F.col(f) for f in names]), JSON_WRITE_OPTIONS)
    # Quotes inside a string are escaped, so this only meets the field itself.
    return F.regexp_replace(text, r'"amount":"(NaN|-?Infinity)"', '"amount":$1').cast("binary")


def encode_transactions(df: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Encode typed transactions back into message bodies; decoding them gives the fields back.

    NaN and infinite amounts are written as bare tokens, and strings are written as raw UTF-8, byte for byte.
    """
    return df.select(*keep, encode_body().alias("value"))
