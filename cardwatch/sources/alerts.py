"""Alert messages: building the outgoing JSON, parsing incoming JSON, the history table.

Outgoing alerts carry the nine alert fields, with the three window measures
under their wire names (``*_60s``). Incoming payloads are parsed with Spark's
VARIANT type, which keeps JSON value types: a missing field, a JSON null, a
quoted number and a fractional count are all told apart without any Python.
The history keeps one row per (user_id, window_start), the earliest received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.ids import is_valid_id
from cardwatch.functions.timecols import utc_date
from cardwatch.operators.rules import REASONS

WIRE_NAMES = {
    "total_amount": "total_amount_60s",
    "transaction_count": "transaction_count_60s",
    "distinct_devices": "distinct_devices_60s",
}
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
SPACE_PATTERN = "yyyy-MM-dd HH:mm:ss"
HISTORY_COLUMNS = [
    "user_id", "window_start", "window_end", "total_amount", "transaction_count",
    "distinct_devices", "geo_spread_km", "risk_score", "reason", "calculated_at", "window_date",
]
PARSED_COLUMNS = [
    "user_id", "window_start", "window_end", "total_amount", "transaction_count",
    "distinct_devices", "geo_spread_km", "risk_score", "reason",
]
MESSAGE_ORDER = ["received_at", "kafka_partition", "kafka_offset"]
ALERT_KEY = ["user_id", "window_start"]

# Wire field -> (output column, kind).
_FIELDS = [
    ("user_id", "user_id", "id"),
    ("window_start", "window_start", "time"),
    ("window_end", "window_end", "time"),
    ("total_amount_60s", "total_amount", "number"),
    ("transaction_count_60s", "transaction_count", "integer"),
    ("distinct_devices_60s", "distinct_devices", "integer"),
    ("geo_spread_km", "geo_spread_km", "number"),
    ("risk_score", "risk_score", "number"),
    ("reason", "reason", "text"),
]
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def with_payload(alerts: DataFrame) -> DataFrame:
    """Alerts with their outgoing message: ``msg_key`` (user id) and ``msg_value`` (JSON).

    Times are ISO-8601 UTC with milliseconds, amounts and scores JSON numbers
    and counts JSON integers, under the wire field names.
    """
    body = F.struct(
        F.col("user_id"),
        F.date_format("window_start", ISO_PATTERN).alias("window_start"),
        F.date_format("window_end", ISO_PATTERN).alias("window_end"),
        *[F.col(c).alias(w) for c, w in WIRE_NAMES.items()],
        F.col("geo_spread_km"), F.col("risk_score"), F.col("reason"))
    return alerts.withColumn("msg_key", F.col("user_id")).withColumn("msg_value", F.to_json(body))


def alert_payload(alerts: DataFrame) -> DataFrame:
    """One keyed JSON message per alert."""
    return with_payload(alerts).select("user_id", "window_start", "msg_key", "msg_value")


def _parse_time(text: Column) -> Column:
    return F.coalesce(F.try_to_timestamp(text, F.lit(ISO_PATTERN)),
                      F.try_to_timestamp(text, F.lit(SPACE_PATTERN)))


def _typed(field: Column, kind: str) -> tuple[Column, Column]:
    """(value parsed to its type or null, True when the present value is acceptable).

    Text that parses but fails validation (a malformed id) keeps its value and
    is flagged as not acceptable.
    """
    vtype = F.schema_of_variant(field)
    if kind in ("id", "text", "time"):
        text = F.when(vtype == "STRING", F.try_variant_get(field, "$", "string"))
        if kind == "time":
            value = _parse_time(text)
            return value, value.isNotNull()
        ok = text.isNotNull() & (is_valid_id(text) if kind == "id" else F.lit(True))
        return text, ok
    if kind == "integer":
        ok = vtype.isin(_INTEGER_TYPES)
        value = F.when(ok, F.try_variant_get(field, "$", "bigint"))
        return value, value.isNotNull()
    numeric = vtype.isin(_INTEGER_TYPES + ["FLOAT", "DOUBLE"]) | vtype.startswith("DECIMAL")
    value = F.when(numeric, F.try_variant_get(field, "$", "double"))
    return value, value.isNotNull()


def parse_alert_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Typed alert fields of every message plus ``error`` (null when accepted)."""
    doc = F.try_parse_json(F.col(payload))
    # Spark's JSON reader stops after the first value, so also parse the payload as the first
    # element of an array, before its own hash: only a single value leaves the hash in second place.
    digest = F.md5(F.col(payload).cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(',"'), digest, F.lit('"]')))
    single = F.try_variant_get(wrapped, "$[1]", "string") == digest
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & single, F.lit(False))
    typed = []
    missing = F.lit(False)
    bad = F.lit(False)
    for wire, out, kind in _FIELDS:
        field = F.try_variant_get(doc, f"$.{wire}", "variant")
        present = field.isNotNull()
        value, ok = _typed(field, kind)
        typed.append(F.when(is_object & present, value).alias(out))
        missing = missing | ~present
        bad = bad | (present & ~ok)
    reason_text = F.try_variant_get(doc, "$.reason", "string")
    error = (F.when(~is_object, F.lit("malformed_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_value"))
              .when(~reason_text.isin(REASONS), F.lit("unknown_reason")))
    keep = [c for c in messages.columns if c != payload]
    return messages.select(*keep, *typed, error.alias("error"))


def accepted_alerts(parsed: DataFrame) -> DataFrame:
    """Parsed messages that passed every check."""
    return parsed.where(F.col("error").isNull())


def alert_history(parsed: DataFrame) -> DataFrame:
    """One stamped row per (user_id, window_start): the earliest received copy."""
    w = Window.partitionBy(*ALERT_KEY).orderBy(*[F.col(c).asc() for c in MESSAGE_ORDER])
    first = (accepted_alerts(parsed)
             .withColumn("_copy_rank", F.row_number().over(w))
             .where(F.col("_copy_rank") == 1))
    return first.select(*PARSED_COLUMNS,
                        F.col("received_at").alias("calculated_at"),
                        utc_date(F.col("window_start")).alias("window_date"))


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Parsed messages that failed a check, with the error."""
    return parsed.where(F.col("error").isNotNull())
