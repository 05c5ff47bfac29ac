r"""Rebuild conversations from their event logs, and render them as text with a loss mask.

An event has ``conv_id``, ``turn`` (position in the conversation), ``seq`` (position in the log),
``kind``, ``role`` and ``text``. The kinds are:

    message     starts a message with a role and initial text
    delta       appends streamed text to the turn's latest message
    edit        replaces that message's text
    regenerate  discards that message's text and restarts it
    delete      removes that message

A turn is rendered as ``### role: text</turn>`` followed by a newline. These characters are
backslash-escaped: a backslash, a ``#`` that follows another, the slash in ``</turn>``, and a colon
in a role. Delimiters therefore appear only where the template inserts them, and unescaping restores
the original text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routewarden.llm.columns import null_to_empty

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
_TO_ESCAPE = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_TURN = re.compile(rf"{_OPEN}((?:[^\\:]|\\.)*){_AFTER_ROLE}(.*?){_CLOSE}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_AUDIT_DDL = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def format_chats(events: DataFrame, turns_per_part: int = 128) -> DataFrame:
    """Render each ``conv_id`` as ``text``, with ``loss_spans`` covering the assistant messages.

    A span holds zero-based ``start`` and ``stop`` offsets in code points. To limit task and row
    size, each range of ``turns_per_part`` turn numbers forms a ``part`` with its own row.
    Concatenating the parts in ascending order, nulls last, gives the full conversation.

    A null text or role is treated as empty. A null turn sorts last, and a null ``conv_id`` is
    treated as a regular conversation. Redelivered events (equal in all columns) are deduplicated
    unless ``seq`` is null. Events with a null ``seq`` sort first; ties are broken by kind, role and
    text. Unknown event kinds, events with no preceding message and extra columns are ignored.
    Conversations with no remaining messages produce no rows, nor does an empty log.
    """
    events = events.where(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        "kind",
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    return _render_messages(_replay_events(events.repartition("conv_id", "part")))


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert complete messages (``conv_id``, ``turn``, ``role``, ``text``) to an event log."""
    return messages.withColumns(
        {"seq": lit(None).cast("bigint"), "kind": lit("message")}
    )


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and compute metrics to reconcile with the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role
    and text; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``. Parts must be hashed in order, but are streamed one at a time.
    """
    schema = StructType([formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_DDL)])
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows = (
            {"conv_id": conv_id, **_audit_conversation(conv_parts)}
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return sorted_parts.select("conv_id", "text", "loss_spans").mapInArrow(
        audit_partition, schema
    )


def _replay_events(events: DataFrame) -> DataFrame:
    """Rebuild each message from its latest non-delta event and all subsequent deltas."""
    turn_keys = ["conv_id", "part", "turn"]
    kind_order = array_position(lit(list(EVENT_KINDS)), col("kind"))
    turn_window = Window.partitionBy(*turn_keys).orderBy(
        "seq", "kind_order", "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    event = struct("seq", "kind", "role", "text")
    starts_message = col("kind") == "message"

    events = events.withColumn("kind_order", kind_order).withColumn(
        "redelivered",
        col("seq").isNotNull() & lag(event).over(turn_window).eqNullSafe(event),
    )
    numbered_events = events.where("NOT redelivered").withColumns(
        {
            "step": row_number().over(turn_window),
            "message": count_if(starts_message).over(running_window),
            "version": count_if(col("kind") != "delta").over(running_window),
        }
    )
    messages = (
        numbered_events.where("message > 0")
        .groupBy(*turn_keys, "message")
        .agg(
            sort_array(collect_list(struct("step", "version", "role", "text"))).alias(
                "log"
            ),
            F.max("version").alias("latest"),
            count_if(col("kind") == "delete").alias("deletes"),
        )
    )
    latest_events = F.filter("log", lambda entry: entry["version"] == col("latest"))
    return messages.where("deletes = 0").select(
        *turn_keys,
        "message",
        col("log")[0]["role"].alias("role"),
        array_join(latest_events["text"], "").alias("text"),
    )


def _render_messages(messages: DataFrame) -> DataFrame:
    header = concat(lit(_OPEN), _escape("role", also=":"), lit(_AFTER_ROLE))
    turns = messages.withColumns({"header": header, "text": _escape("text")})
    turns = turns.withColumns(
        {"rendered": concat("header", "text", lit(_CLOSE)), "length": length("text")}
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("turn", "message")
    rendered_length = length("header") + col("length") + len(_CLOSE)
    turns = turns.withColumn(
        "stop", F.sum(rendered_length).over(running_window) - len(_CLOSE)
    )
    span = struct((col("stop") - col("length")).alias("start"), "stop")
    loss_span = when(col("role") == "assistant", span)
    sorted_turns = sort_array(collect_list(struct("stop", "rendered")))
    return turns.groupBy("conv_id", "part").agg(
        array_join(sorted_turns["rendered"], "").alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def _escape(text: str, also: str | None = None) -> Column:
    return regexp_replace(text, f"{_TO_ESCAPE}|{also}" if also else _TO_ESCAPE, r"\\$0")


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _audit_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in _TURN.findall(part["text"]):
            turns_hash.update(f"{_unescape(role)}\n{_unescape(text)}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = _unescape(part["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
