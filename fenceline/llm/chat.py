"""Rebuilding conversations from an event log and rendering them for training, in built-in functions.

An event has ``conv_id``, ``turn`` (its message's place in the conversation), ``message_id``, ``seq``, ``kind``,
``role`` and ``text``. By ``kind``:

- ``message`` and ``edit`` set the message's text;
- ``regenerate`` discards the answer so far and starts another, with its own text if it has any;
- ``delta`` appends streamed text;
- ``delete`` removes the message until one of the first three brings it back.

The log is partitioned by conversation, in parts of a bounded number of turns so that an endless one is spread over
tasks. That is the only shuffle in formatting. Only the digests of conversations of several parts need Python.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fenceline.llm.chat_template import ChatTemplate
from fenceline.llm.columns import extract_substrings, null_to_empty
from fenceline.operators.joins import broadcast_by_row_count, null_safe_join
from fenceline.operators.lineage import checkpoint_and_count
from fenceline.session import add_package_to_worker_path

TURNS_PER_PART = 1024

_TEXT_RESET_EVENTS = ("message", "edit", "regenerate")
_EVENT_KINDS = (*_TEXT_RESET_EVENTS, "delta", "delete")


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Fold each message's events in ``seq`` order, and return its ``conv_id``, ``part``, ``turn``, ``role``, ``text``.

    An event that was logged twice counts once, and one of a null or unknown kind not at all. A null ``seq`` comes
    first; ties go by kind in the order above, then by text. The latest role given holds. Null texts and missing roles
    are empty. Null is a conversation or message id like any other, and null turns form a part of their own.
    """
    part = F.floor(F.col("turn") / turns_per_part)
    kind = (F.array_position(F.lit(list(_EVENT_KINDS)), F.col("kind")) - 1).alias(
        "kind"
    )
    # Events cross the shuffle flat, with their kinds as numbers and without the part, which follows from the turn.
    log = events.where(F.col("kind").isin(*_EVENT_KINDS)).select(
        "conv_id", "turn", "message_id", "seq", kind, "role", "text"
    )
    event = F.struct("seq", "kind", null_to_empty("text").alias("text"), "role")
    histories = log.repartition("conv_id", part).withColumn("part", part)
    histories = histories.groupBy("conv_id", "part", "turn", "message_id")
    histories = histories.agg(F.sort_array(F.collect_set(event)).alias("history"))
    return histories.select(
        "conv_id", "part", "turn", F.inline(_fold_message_events(F.col("history")))
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``part``, the formatted ``text`` and its ``loss_spans``, in code points, end exclusive.

    Messages that share a turn are ordered by role, then text. A conversation is its parts in order, a null part last.
    """
    order = "turn", "role", "text"
    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = (
        messages.select(
            "conv_id", "part", *order, template.escape(F.col("text")).alias("body")
        )
        .withColumn(
            "rendered",
            F.concat(template.header(F.col("role")), "body", F.lit(template.closing)),
        )
        .withColumn(
            "end",
            (F.sum(F.length("rendered")).over(so_far) - len(template.closing)).cast(
                "int"
            ),
        )
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return turns.groupBy("conv_id", "part").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"], ""
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``render`` the ``final_messages`` of a log; those two say what becomes of nulls, ties and repeated events.

    No text is cut, however long. Other columns are ignored, whatever their names, and an empty log gives no rows.
    """
    return render_messages(reconstruct_messages(events, turns_per_part), template)


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read formatted parts back, for an audit: each conversation's turns and its text under the loss mask.

    Returns ``n_turns``, ``turns_sha256`` (of role, LF, text, LF per turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``. Parts are parsed where they lie, and a conversation that has only part 0 is hashed there too.
    SHA-256 is sequential, so the parts of a longer one are sorted and pass through one task, one after another.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    trained = F.transform(
        extract_substrings(F.col("text"), F.col("loss_spans")),
        lambda body: template.unescape(body),
    )
    parsed = formatted.select(
        "conv_id",
        "part",
        "text",
        "loss_spans",
        template.parse(F.col("text")).alias("turns"),
    )
    parsed = parsed.withColumns(
        {"spoken": F.array_join(lines, ""), "loss": F.array_join(trained, "")}
    )
    parts = parsed.select(
        "conv_id",
        "part",
        "spoken",
        "loss",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    turns_sha256 = F.sha2("spoken", 256).alias("turns_sha256")
    loss_sha256 = F.sha2("loss", 256).alias("loss_sha256")
    digests = (
        "conv_id",
        "n_turns",
        turns_sha256,
        "loss_chars",
        loss_sha256,
        "formatted_chars",
    )

    # This filter on the part reaches the scan of the log, so that only the later parts are formatted for it.
    longer, n_longer = checkpoint_and_count(
        formatted.where(~F.col("part").eqNullSafe(0)).select("conv_id").distinct()
    )
    if not n_longer:
        return parts.select(*digests)
    add_package_to_worker_path(formatted.sparkSession)
    longer = broadcast_by_row_count(longer, n_longer)
    short = null_safe_join(parts, longer, ["conv_id"], "left_anti").select(*digests)
    schema = short.schema.toNullable()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversations in batched(_stream_digests(batches), 10_000):
            yield pa.RecordBatch.from_pylist(
                list(conversations), to_arrow_schema(schema)
            )

    long = null_safe_join(parts, longer, ["conv_id"], "left_semi")
    long = long.withColumns(
        {name: F.col(name).cast("binary") for name in ("spoken", "loss")}
    )
    in_order = long.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return short.union(in_order.mapInArrow(digest, schema))


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sum up and hash parts that arrive conversation by conversation and in order, without keeping any."""
    parts = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, own in groupby(parts, lambda part: part["conv_id"]):
        spoken, loss = hashlib.sha256(), hashlib.sha256()
        sums = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in own:
            spoken.update(part["spoken"])
            loss.update(part["loss"])
            sums = {name: so_far + part[name] for name, so_far in sums.items()}
        yield {
            "conv_id": conv_id,
            "turns_sha256": spoken.hexdigest(),
            "loss_sha256": loss.hexdigest(),
            **sums,
        }


def _fold_message_events(history: Column) -> Column:
    """An array of the message that ``history`` leaves, or an empty one if it ends deleted.

    The state notes where the current text begins instead of holding it, so deltas are joined once, at the end.
    """

    def state(seen: Column, begins: Column, role: Column) -> Column:
        return F.struct(seen.alias("seen"), begins.alias("begins"), role.alias("role"))

    def apply(before: Column, event: Column) -> Column:
        seen, kind = before["seen"] + 1, event["kind"]
        begins = F.when(kind < len(_TEXT_RESET_EVENTS), seen).when(
            kind == _EVENT_KINDS.index("delta"), before["begins"]
        )
        return state(seen, begins, F.coalesce(event["role"], before["role"]))

    def message(final: Column) -> Column:
        text = F.array_join(
            F.slice(history["text"], final["begins"], final["seen"]), ""
        )
        left = F.array(F.struct(final["role"].alias("role"), text.alias("text")))
        return F.when(final["begins"].isNotNull(), left).otherwise(F.array())

    return F.aggregate(history, state(F.lit(0), F.lit(1), F.lit("")), apply, message)
