"""Render multi-party conversations as chat training examples, one per participant.

In a participant's example that speaker is the assistant, everyone else is a named user, and the
loss mask covers only the speaker's messages. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.operators.joins import lookup_join
from dialmart.operators.ordered import with_running_aggregates
from dialmart.scratch import materialise

UNKNOWN_SPEAKER = "unknown"
_CONVERSATION = ["conv_id"]
_ORDER = ["turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: `start`, role, newline, text, `end`, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="
    # Non-participant roles: they keep their role name and are never rendered as the assistant.
    narrators: Sequence[str] = ("system",)

    def takes_part(self, role: Column) -> Column:
        """Check whether the role is a participant, i.e. not null and not in `narrators`."""
        return role.isNotNull() & ~role.isin(*self.narrators)

    def room_for(self, text: Column) -> Column:
        """Estimate the rendered length, in characters, of a message with this text."""
        return F.length(text) + len(self.start + self.named_user + self.end) + 2

    def header(self, role: Column, speaker: Column) -> Column:
        """Build the header for a message from `role`, treating `speaker` as the assistant."""
        name = F.regexp_replace(
            F.coalesce(role, F.lit(UNKNOWN_SPEAKER)), r"[\s<|>]", "_"
        )
        role_label = (
            F.when(role == speaker, self.assistant)
            .when(role.isin(*self.narrators), role)
            .otherwise(F.concat(F.lit(self.named_user), name))
        )
        return F.concat(F.lit(self.start), role_label, F.lit("\n"))


def render_per_speaker(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 65_536
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows once per participant, as identified by `role`.

    Returns `conv_id`, `speaker`, `part`, `n_messages`, `text`, `loss_spans` and `n_loss_chars`.
    Spans are [start, end) code point offsets into `text` and cover each of the speaker's messages,
    including its end marker. They are computed from lengths, so a marker quoted in a message cannot
    shift them.

    Conversations are split at message boundaries into parts of about `part_chars` characters, so no
    task has to hold a very large conversation in full. Concatenating the parts in `part` order
    reconstructs the conversation.

    Turns are ordered by `turn` (nulls first), then by role and text. Duplicate rows are dropped.
    Null text is treated as empty, and long messages are never split. A null role is rendered as a
    user named `unknown` and gets no example of its own. Rows with a null `conv_id` form one
    conversation. Empty input and conversations without participants produce no rows. Other columns
    are ignored.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    messages = turns.select("conv_id", "turn", F.col("role").cast("string"), text)
    sizes = messages.groupBy("conv_id").agg(
        F.sum(template.room_for(F.col("text"))).alias("chars")
    )
    long_ids = materialise(sizes.filter(F.col("chars") > part_chars).select("conv_id"))
    short_convs, long_convs = (
        lookup_join(messages, long_ids, _CONVERSATION, how, nulls_match=True)
        for how in ("anti", "semi")
    )
    speaker_parts = _group_single_part(short_convs, template).unionByName(
        _group_multipart(long_convs, template, part_chars)
    )

    speaker = F.col("speaker")
    formatted = F.transform(
        "messages",
        lambda message: F.struct(
            template.header(message["role"], speaker).alias("header"),
            F.concat(message["text"], F.lit(template.end)).alias("body"),
            message["role"].eqNullSafe(speaker).alias("own"),
        ),
    )
    lines = F.transform(
        "messages", lambda m: F.concat(m["header"], m["body"], F.lit("\n"))
    )
    examples = speaker_parts.withColumn("messages", formatted).select(
        "conv_id",
        speaker,
        "part",
        F.size("messages").cast("bigint").alias("n_messages"),
        F.array_join(lines, "").alias("text"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    )
    n_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return examples.withColumn("n_loss_chars", n_loss_chars)


def _group_single_part(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Group single-part conversations into (conv_id, part, messages, speaker) in one shuffle."""
    conversations = messages.groupBy("conv_id").agg(
        _collect_messages(), F.lit(0).alias("part")
    )
    speakers = F.filter(F.array_distinct("messages.role"), template.takes_part)
    return conversations.withColumn("speaker", F.explode(speakers))


def _group_multipart(
    messages: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Split conversations of any length into (conv_id, part, messages, speaker) rows."""
    lengths = {"before": template.room_for(F.col("text"))}
    with_offsets = with_running_aggregates(
        messages.distinct(), _CONVERSATION, _ORDER, sums=lengths
    )
    part = F.floor(F.col("before") / part_chars).alias("part")
    parts = with_offsets.groupBy("conv_id", part).agg(_collect_messages())
    speakers = messages.select("conv_id", F.col("role").alias("speaker")).distinct()
    participants = speakers.filter(template.takes_part(F.col("speaker")))
    return lookup_join(parts, participants, _CONVERSATION, "inner", nulls_match=True)


def _collect_messages() -> Column:
    return F.sort_array(F.collect_set(F.struct(*_ORDER))).alias("messages")


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + F.length(message["header"])
        end = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["own"], appended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: bigint, end: bigint>>")
    initial = F.struct(F.lit(0).cast("bigint").alias("at"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
