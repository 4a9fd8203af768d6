"""Payment topic messages: framing, writer-schema lookup, decoding and encoding.

A message value is one magic byte (0), a 4-byte big-endian schema id and an
Avro binary body written with that registered schema. Header checks are
Spark expressions; only the body decode and encode run in Python, inside
``mapInArrow`` over Arrow batches, with every other column passed through
untouched. The schema registry holds schemas, not data, and does not grow with
it: it is read once and shipped to the tasks with the function closure.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.session import ship_with_tasks
from cardwatch.sources import avro_columns, avro_records
from cardwatch.sources.avro_records import (
    BodyError,
    FieldSpec,
    decode_record,
    encode_record,
    frame,
    record_fields,
)

PAYMENT_SUBJECT = "card-payments-value"
FRAME_KEY = ["topic", "kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["broker_ts", "kafka_partition", "kafka_offset"]
REJECT_REASONS = ["null_value", "too_short", "bad_magic", "unknown_schema", "wrong_subject",
                  "bad_body"]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("device_fingerprint", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
])
DECODED_FIELDS = TRANSACTION_SCHEMA.fields + [T.StructField("channel", T.StringType())]
FRAME_SCHEMA = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
])
_ARROW_KIND = {T.StringType(): "string", T.DoubleType(): "double", T.LongType(): "long"}
# Writer types whose every value fits a decoded column.
_FITS = {"string": {"string"}, "double": {"double", "float", "int"}, "long": {"long", "int"}}


@dataclass(frozen=True)
class WriterSchemas:
    """Registered schema ids: those of the payment subject with their fields, and the rest."""
    payment: dict[int, tuple[FieldSpec, ...] | None]
    other_ids: frozenset[int]


def load_writer_schemas(registry: DataFrame, subject: str = PAYMENT_SUBJECT) -> WriterSchemas:
    """Read the registry and parse the subject's schemas."""
    rows = registry.select("schema_id", "subject", "schema_json").collect()
    payment: dict[int, tuple[FieldSpec, ...] | None] = {}
    other: set[int] = set()
    for r in rows:
        if r.subject != subject:
            other.add(int(r.schema_id))
            continue
        try:
            fields = record_fields(r.schema_json)
            if not _fits_transactions(fields):
                fields = None
        except (ValueError, KeyError, TypeError):
            fields = None
        payment[int(r.schema_id)] = fields
    return WriterSchemas(payment, frozenset(other - set(payment)))


def _fits_transactions(fields: tuple[FieldSpec, ...]) -> bool:
    """The schema's known fields have types that fit the decoded columns."""
    expected = {f.name: _ARROW_KIND[f.dataType] for f in DECODED_FIELDS}
    for f in fields:
        want = expected.get(f.name)
        if want is not None and not set(f.branches) <= _FITS[want] | {"null"}:
            return False
    return True


# --- header -----------------------------------------------------------------------

def _header_bytes(value: Column, pos: int, n: int) -> Column:
    return F.conv(F.hex(value.substr(F.lit(pos), F.lit(n))), 16, 10).cast("long")


def unframe_messages(frames: DataFrame) -> DataFrame:
    """Magic byte, unsigned schema id and body of every message of at least 5 bytes."""
    v = F.col("msg_value")
    return (frames.where(v.isNotNull() & (F.length(v) >= 5))
                  .select(*FRAME_KEY,
                          _header_bytes(v, 1, 1).cast("int").alias("magic"),
                          _header_bytes(v, 2, 4).alias("schema_id"),
                          v.substr(F.lit(6), F.length(v) - F.lit(5)).alias("body")))


def _signed_id(unsigned: Column) -> Column:
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned).cast("int")


def check_headers(frames: DataFrame, schemas: WriterSchemas) -> DataFrame:
    """Add ``schema_id`` (int) and ``reason``: the first failed header check, else null."""
    v = F.col("msg_value")
    long_enough = v.isNotNull() & (F.length(v) >= 5)
    sid = F.when(long_enough, _signed_id(_header_bytes(v, 2, 4)))
    magic = _header_bytes(v, 1, 1)
    payment_ids = sorted(schemas.payment)
    known_ids = sorted(set(payment_ids) | schemas.other_ids)
    is_payment = sid.isin(payment_ids) if payment_ids else F.lit(False)
    is_known = sid.isin(known_ids) if known_ids else F.lit(False)
    reason = (F.when(v.isNull(), F.lit("null_value"))
               .when(F.length(v) < 5, F.lit("too_short"))
               .when(magic != 0, F.lit("bad_magic"))
               .when(~is_known, F.lit("unknown_schema"))
               .when(~is_payment, F.lit("wrong_subject")))
    return frames.withColumn("schema_id", sid).withColumn("reason", reason)


# --- body decode ------------------------------------------------------------------

def _decoded_columns() -> list[tuple[str, str]]:
    return [(f.name, _ARROW_KIND[f.dataType]) for f in DECODED_FIELDS]


def _row_decode(batch: pa.RecordBatch, payment: dict, pending: list[bool]
                ) -> tuple[list, list[list]]:
    """Per-message decode of a batch (for schemas the column decoder does not cover)."""
    names = [f.name for f in DECODED_FIELDS]
    values = batch.column("msg_value").to_pylist()
    sids = batch.column("schema_id").to_pylist()
    reasons = batch.column("reason").to_pylist()
    cols: list[list] = [[] for _ in names]
    out_reason = []
    for value, sid, reason, todo in zip(values, sids, reasons, pending):
        rec = None
        if todo:
            fields = payment.get(sid)
            try:
                if fields is None:
                    raise BodyError("writer schema unusable")
                rec = decode_record(fields, value, 5)
            except BodyError:
                reason = "bad_body"
        out_reason.append(reason)
        for c, n in zip(cols, names):
            c.append(rec.get(n) if rec else None)
    return out_reason, cols


def _decode_batches(batches: Iterator[pa.RecordBatch], payment: dict, passthrough: list[str]
                    ) -> Iterator[pa.RecordBatch]:
    columns = _decoded_columns()
    names = [n for n, _ in columns]
    arrow_types = {"string": pa.string(), "double": pa.float64(), "long": pa.int64()}
    vector = {sid: f for sid, f in payment.items() if f is not None and avro_columns.supports(f)}
    unusable = [sid for sid, f in payment.items() if f is None]
    for batch in batches:
        pending = batch.column("reason").is_null().to_numpy(zero_copy_only=False)
        sid = batch.column("schema_id").fill_null(-1).to_numpy(zero_copy_only=False)
        in_vector = pending & np.isin(sid, list(vector))
        no_schema = pending & np.isin(sid, unusable)
        arrays = [batch.column(n) for n in passthrough]
        if (pending & ~in_vector & ~no_schema).any():
            reasons, cols = _row_decode(batch, payment, pending.tolist())
            arrays.append(pa.array(reasons, pa.string()))
            arrays.extend(pa.array(c, arrow_types[k]) for c, (_, k) in zip(cols, columns))
        else:
            ok, decoded = avro_columns.decode_batch(
                batch.column("msg_value"), np.where(in_vector, sid, -1), vector, columns)
            failed = (in_vector & ~ok) | no_schema
            reason = pc.if_else(pa.array(failed), pa.scalar("bad_body"), batch.column("reason"))
            arrays.append(reason)
            arrays.extend(decoded[n] for n in names)
        yield pa.RecordBatch.from_arrays(arrays, names=passthrough + ["reason"] + names)


def decode_frames(frames: DataFrame, schemas: WriterSchemas) -> DataFrame:
    """Every frame with ``schema_id``, ``reason`` (null when it decodes) and the decoded fields."""
    checked = check_headers(frames, schemas)
    passthrough = [c for c in checked.columns if c != "reason"]
    out_schema = T.StructType(
        [checked.schema[c] for c in passthrough]
        + [T.StructField("reason", T.StringType())] + DECODED_FIELDS)
    payment = dict(schemas.payment)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(batches, payment, passthrough)

    return checked.mapInArrow(run, out_schema)


INGEST_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields] + [
    "schema_id", "channel", "topic", "kafka_partition", "kafka_offset", "broker_ts"]
REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value",
                  "schema_id", "reason"]


def decoded_transactions(decoded: DataFrame) -> DataFrame:
    """Rows of the frames that decode, repeated deliveries included."""
    return decoded.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)


def rejected_frames(decoded: DataFrame) -> DataFrame:
    """Frames that do not decode, with the first failed check."""
    return decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def avro_ingest(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """Decoded payments of a frame table, with the writer schemas of a registry table."""
    return decoded_transactions(decode_frames(frames, load_writer_schemas(registry)))


def frame_outcomes(decoded: DataFrame) -> Column:
    """'ok' for a decoded frame, else its reject reason."""
    return F.coalesce(F.col("reason"), F.lit("ok"))


# --- encode -------------------------------------------------------------------------

def _encode_batches(batches: Iterator[pa.RecordBatch], fields: tuple[FieldSpec, ...],
                    schema_id: int) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in fields]
    vector = avro_columns.supports(fields)
    for batch in batches:
        if vector:
            values = avro_columns.encode_batch({n: batch.column(n) for n in names}, fields,
                                               schema_id)
        else:
            cols = {n: batch.column(n).to_pylist() for n in names}
            values = pa.array([frame(schema_id, encode_record(fields, {n: cols[n][i] for n in names}))
                               for i in range(batch.num_rows)], pa.binary())
        keys = batch.column("user_id").cast(pa.binary())
        yield pa.RecordBatch.from_arrays([keys, values, batch.column("event_ms")],
                                         names=["msg_key", "msg_value", "event_ms"])


def encode_transactions(tx: DataFrame, registry: DataFrame, schema_id: int = 1,
                        partitions: int = 12) -> DataFrame:
    """Framed Avro messages keyed by user id, with a partition that depends on the key only."""
    schemas = load_writer_schemas(registry)
    fields = schemas.payment.get(schema_id)
    if fields is None:
        raise ValueError(f"schema {schema_id} is not a usable payment schema")
    names = [f.name for f in fields]
    src = tx.select(*[c if c in tx.columns else F.lit(None).alias(c) for c in names],
                    F.unix_millis("event_time").alias("event_ms"))
    if "user_id" not in names:
        raise ValueError("payment schema lacks user_id")
    out_schema = T.StructType([T.StructField("msg_key", T.BinaryType()),
                               T.StructField("msg_value", T.BinaryType()),
                               T.StructField("event_ms", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_batches(batches, fields, schema_id)

    encoded = src.mapInArrow(run, out_schema)
    return encoded.withColumn("kafka_partition",
                              F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int"))


def write_messages(messages: DataFrame, root: str) -> str:
    """Write keyed messages as a new version of a topic folder, one sub-folder per partition.

    Rows are ordered by user and event time within a partition. A busy user's
    messages are split over several files by time, all in the same partition.
    """
    from cardwatch.sources.tables import write_version

    return write_version(messages, root, ["msg_key", "event_ms", "msg_value"], "kafka_partition")


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send keyed messages to a topic in their computed partitions (needs the Kafka connector)."""
    (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
                     F.col("kafka_partition").alias("partition"))
             .write.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).save())


ship_with_tasks(avro_records, avro_columns, sys.modules[__name__])
