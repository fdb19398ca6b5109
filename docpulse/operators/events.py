"""Activity-topic records to canonical activity rows.

The chain is ``repair_payloads -> decode_events -> resolve_node_ids ->
normalize_activities``.  Every step is a stateless projection, so the same functions
serve a batch table and a streaming source.  The payload schema is fixed: unknown
fields are ignored and never change the output columns.  Each payload is parsed as sent, and
if that fails from its first ``{``, all inside the JVM.  Jobs name the columns they need, so
that no other field is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpulse.functions.ids import node_id_from_page, strip_version_suffix
from docpulse.functions.jsonx import parse_json_object, text_list, whole_number
from docpulse.functions.time import utc_month
from docpulse.vocabulary import ACTIVITY_EVENT_CLASS, DEFAULT_WEIGHTS, INTEREST_TYPES, UPDATED

RECORD_KEY = ["topic_partition", "msg_offset"]

ACTIVITY_COLUMNS = [
    "topic_partition", "msg_offset", "event_id", "ts", "year_month", "username", "node_id",
    "site_id", "activity_type", "node_type", "mime_type", "paths",
]

# Decoded fields behind the activity columns of another name.
_DECODED_AS = {"event_id": "txn_id", "ts": "event_ms", "year_month": "event_ms"}


def _tail_from_brace(value: Column) -> Column:
    return F.when(F.instr(value, "{") > 0, F.substr(value, F.instr(value, "{")))


def _with_parse(raw: DataFrame, names: Iterable[str] = ()) -> DataFrame:
    """Add ``_whole`` (the fields of the value as sent) and ``_tail`` (those from its first '{')."""
    whole = parse_json_object(F.col("value"), names)
    tail = F.when(F.col("_whole").isNull(), parse_json_object(_tail_from_brace(F.col("value")), names))
    return raw.withColumn("_whole", whole).withColumn("_tail", tail)


def repair_payloads(raw: DataFrame) -> DataFrame:
    """Rescue payloads with junk before the JSON object.

    ``repaired`` is the value when it is one JSON object, else the text from its first
    ``{`` when that is one, else null; ``status`` is ``ok``, ``repaired`` or ``rejected``.
    """
    parsed = _with_parse(raw)
    return parsed.select(
        *RECORD_KEY,
        "value",
        F.when(F.col("_whole").isNotNull(), F.col("value"))
        .when(F.col("_tail").isNotNull(), _tail_from_brace(F.col("value")))
        .alias("repaired"),
        F.when(F.col("_whole").isNotNull(), F.lit("ok"))
        .when(F.col("_tail").isNotNull(), F.lit("repaired"))
        .otherwise(F.lit("rejected"))
        .alias("status"),
    )


def decode_events(raw: DataFrame, event_class: str = ACTIVITY_EVENT_CLASS,
                  keep: Iterable[str] = ("arrived_at",), only: Iterable[str] | None = None) -> DataFrame:
    """Decode repaired payloads with the fixed activity-event schema.

    ``status`` is ``rejected`` when no JSON object can be recovered, ``other_class`` when
    ``@class`` differs from ``event_class``, else ``ok``; only ``ok`` rows carry fields.
    ``activityData`` may be a string holding an object or an object; ``title`` and
    ``page`` come from it.  Values are copied, never trimmed or case-folded.  With ``only``
    no other fields are read and returned.
    """
    names = {
        "event_class": "@class", "activity_type": "type", "txn_id": "txnId", "site_id": "siteId",
        "username": "username", "node_type": "nodeType", "event_ms": "timestamp", "node_id_raw": "nodeId",
        "mime_type": "mimeType", "paths": "paths", "title": "activityData", "page": "activityData",
    }
    if only is not None:
        wanted = set(only)
        names = {column: name for column, name in names.items() if column in wanted}
    parsed = _with_parse(raw, dict.fromkeys(["@class", *names.values()])).withColumn("_obj", F.coalesce("_whole", "_tail"))
    obj = F.col("_obj")
    status = (
        F.when(obj.isNull(), F.lit("rejected"))
        .when(obj["@class"].isNull() | (obj["@class"] != F.lit(event_class)), F.lit("other_class"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    read = {
        "event_ms": whole_number, "paths": text_list,
        "title": lambda data: F.get_json_object(data, "$.title"),
        "page": lambda data: F.get_json_object(data, "$.page"),
    }
    fields = {column: read.get(column, lambda text: text)(obj[name]) for column, name in names.items()}
    passthrough = [c for c in keep if c in raw.columns]
    decoded = F.struct(
        F.col("status"), *[F.when(ok, expr).alias(name) for name, expr in fields.items()]
    )
    # The fields come out of a generator, so filters on them (status, node id) stay above
    # it and the optimizer cannot copy the parse into every predicate.
    return parsed.withColumn("status", status).select(
        *RECORD_KEY, *passthrough, F.inline(F.array(decoded))
    )


def resolve_node_ids(decoded: DataFrame) -> DataFrame:
    """Add ``node_id``: the event's own id when not empty, else the id in its page URL.

    Only ``ok`` rows are kept.  The page must be a whole document or folder page; the id
    stops at the first ``&``.
    """
    own = F.col("node_id_raw")
    node_id = F.when(own.isNotNull() & (own != ""), own).otherwise(node_id_from_page(F.col("page")))
    return decoded.where(F.col("status") == "ok").withColumn("node_id", node_id)


def normalize_activities(resolved: DataFrame, columns: Iterable[str] = ACTIVITY_COLUMNS) -> DataFrame:
    """Canonical activity rows of resolved events; rows with no node id are dropped.

    ``event_id`` is the transaction id, ``ts`` the event time, ``year_month`` its UTC month;
    a null MIME type becomes ``''``.  Redelivered copies stay separate rows.  ``columns``
    selects some of the activity columns.
    """
    ts = F.timestamp_millis(F.col("event_ms"))
    derived = {
        "event_id": F.col("txn_id"),
        "ts": ts,
        "year_month": utc_month(ts),
        "mime_type": F.coalesce(F.col("mime_type"), F.lit("")),
    }
    return resolved.where(F.col("node_id").isNotNull()).select(
        *[derived.get(c, F.col(c)).alias(c) for c in columns])


def activities_from_records(raw: DataFrame, columns: Iterable[str] = ACTIVITY_COLUMNS,
                            event_class: str = ACTIVITY_EVENT_CLASS) -> DataFrame:
    """Raw topic records straight to the given columns of canonical activity rows."""
    columns = list(columns)
    fields = ["node_id_raw", "page", *[_DECODED_AS.get(c, c) for c in columns]]
    return normalize_activities(resolve_node_ids(decode_events(raw, event_class, (), fields)), columns)


def event_rejects(raw: DataFrame, event_class: str = ACTIVITY_EVENT_CLASS) -> DataFrame:
    """Records that cannot become activity rows, with ``reason`` and the original payload.

    ``undecodable`` when no JSON object can be recovered, ``no_node_id`` when an activity
    event has no id of its own and no usable page.  Other event classes are not rejects.
    """
    return rejects_of_decoded(decode_events(raw, event_class, keep=("arrived_at", "value")))


def rejects_of_decoded(decoded: DataFrame) -> DataFrame:
    """The rejects of :func:`event_rejects` from rows already decoded with ``arrived_at`` and ``value``."""
    own = F.col("node_id_raw")
    has_node = (own.isNotNull() & (own != "")) | node_id_from_page(F.col("page")).isNotNull()
    reason = (
        F.when(F.col("status") == "rejected", F.lit("undecodable"))
        .when((F.col("status") == "ok") & ~has_node, F.lit("no_node_id"))
    )
    return (
        decoded.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "arrived_at", "reason", "value")
    )


def canonicalize_node_ids(df: DataFrame, column: str = "node_id",
                          output: str = "canonical_node_id") -> DataFrame:
    """Add ``output``: ``column`` without its last ``;version`` suffix."""
    return df.withColumn(output, strip_version_suffix(F.col(column)))


def score_activities(activity: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``rating``: the weight of the activity type, exact match, else 0.0."""
    rating = F.lit(0.0)
    if weights:
        table = F.create_map(*[F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))])
        rating = F.coalesce(F.try_element_at(table, F.col("activity_type")), F.lit(0.0))
    return activity.withColumn("rating", rating.cast("double"))


def interesting_events(activity: DataFrame, types: Iterable[str] = INTEREST_TYPES) -> DataFrame:
    """Previews, likes and comments (or the given ``types``), duplicates kept."""
    return activity.where(F.col("activity_type").isin(list(types)))


def content_updates(activity: DataFrame, update_type: str = UPDATED) -> DataFrame:
    """Document updates that should trigger text extraction, with the document's path.

    Keeps updates with a node id and a MIME type; ``path`` is the first of ``paths``.
    """
    return activity.where(
        (F.col("activity_type") == update_type)
        & (F.col("node_id") != "")
        & (F.col("mime_type") != "")
    ).withColumn("path", F.get(F.col("paths"), 0))


def activity_feed(raw: DataFrame, shape: str = "whole") -> DataFrame:
    """Mirror every topic record to the dashboard feed, before any decoding.

    ``whole`` keeps the payload; ``wrapped`` wraps it as ``{"msg": payload}``; ``cut``
    keeps ``{"nodeId", "path", "type"}`` of a decodable payload, ``path`` holding its
    ``activityData`` (records that are not JSON objects give ``{}``).
    """
    value = F.col("value")
    if shape == "wrapped":
        value = F.to_json(F.struct(value.alias("msg")))
    elif shape == "cut":
        names = ["nodeId", "activityData", "type"]
        obj = F.coalesce(parse_json_object(value, names), parse_json_object(_tail_from_brace(value), names))
        value = F.to_json(F.struct(obj["nodeId"].alias("nodeId"), obj["activityData"].alias("path"), obj["type"].alias("type")))
    elif shape != "whole":
        raise ValueError(f"unknown feed shape {shape!r}")
    return raw.select(*RECORD_KEY, value.alias("value"))
