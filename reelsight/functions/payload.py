"""Decoding posted behaviour bodies (JSON payloads on the behaviour topic).

Every field is parsed as text first: a JSON number then arrives as its literal
text ("123", "1.5"), a quoted number as its digits, and nested values as JSON
text.  Typing afterwards with strict patterns and ``try_cast`` lets us accept
digit strings while rejecting fractions, words and overflow, and it never
fails the job on a bad message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from reelsight import schemas
from reelsight.functions.columns import parse_clock_text

WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """Text holding a whole number that fits ``type_name``, else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(type_name))


def decimal_number(text: Column) -> Column:
    """Text holding a finite JSON number, as a double; else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def sent_clock(text: Column) -> Column:
    """The wall-clock time of a body's ``timestamp`` ('yyyy-MM-ddTHH:mm:ss', any fraction dropped), else null."""
    return F.when(F.substring(text, 11, 1) == "T", parse_clock_text(F.overlay(text, F.lit(" "), 11)))


def decode_payload(payload) -> Column:
    """Struct of the body's fields, typed; fields are null when absent or bad.

    Empty, non-JSON and cut-off payloads give a null ``user_id`` (and so are
    rejected by every reader).
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    # Only standard JSON: no single quotes, no NaN/Infinity tokens.  The payload is
    # read as the first of two array elements.  Whatever follows its object would
    # hide the second one, which names the payload's hash, or stand before it.
    # The test guards the user id only: a message without a usable user is
    # rejected whatever its other fields hold, and keeping the parse outside a
    # conditional lets all fields share one evaluation of it.
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(payload).cast("string")
    bodies = F.from_json(F.concat(F.lit("["), payload, F.lit(', {"mark": "'), mark, F.lit('"}]')),
                         ArrayType(StructType([*schemas.PAYLOAD_TEXT.fields, StructField("mark", StringType())])), options)
    one_object = (F.ltrim(payload, F.lit(" \t\n\r")).startswith("{") & (F.size(bodies) == 2)
                  & (F.get(bodies, F.lit(1))["mark"] == mark))
    body = F.get(bodies, F.lit(0))
    return F.struct(
        F.when(one_object, whole_number(body["userId"])).alias("user_id"),
        whole_number(body["videoId"]).alias("video_id"),
        body["videoCategory"].alias("video_category"),
        whole_number(body["likeType"], "int").alias("like_type"),
        whole_number(body["relayType"], "int").alias("relay_type"),
        decimal_number(body["viewingTime"]).alias("viewing_time"),
        body["timestamp"].alias("sent_time"),
    )
