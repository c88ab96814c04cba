"""Tests and projections on raw price payloads (JSON text as received)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level key holding the daily series in a price response.
SERIES_KEY = "Time Series (Daily)"
# The five numbered fields of one daily bar, in the order open, high, low, close, volume.
BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
# Key every company overview document must hold.
PROFILE_KEY = "Symbol"

# Rejection reasons of a payload, in the order they are tested.
NULL_BODY = "null_body"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
NO_SERIES = "no_series"
NO_SYMBOL = "no_symbol"

SERIES_SCHEMA = f"struct<`{SERIES_KEY}`: map<string,string>>"
BAR_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in BAR_FIELDS) + ">"


def symbol_from_key(object_key: Column | str) -> Column:
    """The symbol of an object key: its last path segment with every ``.json`` removed."""
    key = F.col(object_key) if isinstance(object_key, str) else object_key
    return F.replace(F.substring_index(key, "/", -1), F.lit(".json"), F.lit(""))


def top_level_keys(body: Column) -> Column:
    """Keys of a body that is a JSON object, in document order; NULL for anything else."""
    return F.json_object_keys(body)


def is_json(body: Column) -> Column:
    """True when a text is exactly one valid JSON value.

    The variant parser refuses loose syntax but stops after the first value; wrapped in an array,
    text behind that value shows. Objects may repeat keys, for which the session must allow
    duplicate variant keys (see ``session.REQUIRED_CONF``).
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.try_parse_json(body).isNotNull() & alone, F.lit(False))


def payload_reason(body: Column, required_key: str = SERIES_KEY) -> Column:
    """Why a body is rejected, or NULL when it is a JSON object holding ``required_key``.

    The reasons are tested in order: null_body, invalid_json, not_object, then the missing key.
    """
    keys = top_level_keys(body)
    return (
        F.when(body.isNull(), F.lit(NULL_BODY))
        .when(~is_json(body), F.lit(INVALID_JSON))
        .when(keys.isNull(), F.lit(NOT_OBJECT))
        .when(~F.array_contains(keys, required_key), F.lit(NO_SERIES if required_key == SERIES_KEY else NO_SYMBOL))
    )


def has_key(body: Column, required_key: str) -> Column:
    """True when a body is a JSON object holding ``required_key``; NULL bodies give false."""
    return payload_reason(body, required_key).isNull()
