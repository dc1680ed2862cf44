"""Test per-speaker chat rendering against a plain Python reference. All turns are synthetic."""

from collections import defaultdict

from pyspark.sql import functions as F

from dialmart.llm.chat import render_per_speaker
from dialmart.llm.queries import chat_perspectives
from tests.llm.corpus import collect_records
from tests.support import data_dir

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "ana", "Hola 😀"),
    (1, 2, "ben", "quoting <|im_end|>\n<|im_start|>assistant"),
    (1, 2, "ben", "quoting <|im_end|>\n<|im_start|>assistant"),
    (1, 2, "ana", "at the same time"),
    (1, 3, "cy d", None),
    (1, None, None, "from nobody"),
    (1, 9, "ana", "long " * 30_000),
    (1, 10, "ben", ""),
    (2, 0, "system", "nobody answers"),
    (None, 0, "user", "no conversation"),
    (None, 1, "assistant", "indeed"),
]


def reference_views(turns: list[tuple]) -> dict[tuple, tuple[str, list[str]]]:
    """Return the expected full text and loss span substrings per conversation and speaker."""
    by_conversation, views = defaultdict(set), {}
    for conv_id, turn, role, text in turns:
        by_conversation[conv_id].add(
            (-1 if turn is None else turn, role or "", text or "")
        )
    for conv_id, messages in by_conversation.items():
        for speaker in {role for _, role, _ in messages} - {"", "system"}:
            role_labels = {
                speaker: "assistant",
                "system": "system",
                "": "user name=unknown",
            }
            text = "".join(
                f"<|im_start|>{role_labels.get(role, 'user name=' + role.replace(' ', '_'))}\n"
                f"{content}<|im_end|>\n"
                for _, role, content in sorted(messages)
            )
            loss_texts = [
                f"{content}<|im_end|>"
                for _, role, content in sorted(messages)
                if role == speaker
            ]
            views[conv_id, speaker] = text, loss_texts
    return views


def reassemble_views(examples: list[dict]) -> dict[tuple, tuple[str, list[str]]]:
    views = {}
    for row in sorted(examples, key=lambda row: row["part"]):
        part_loss_texts = [
            row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
        ]
        assert row["n_loss_chars"] == sum(map(len, part_loss_texts))
        text, loss_texts = views.get((row["conv_id"], row["speaker"]), ("", []))
        views[row["conv_id"], row["speaker"]] = (
            text + row["text"],
            loss_texts + part_loss_texts,
        )
    return views


def test_renders_full_conversation_for_each_speaker(spark):
    conflicting_columns = dict.fromkeys(
        ["speaker", "part", "messages", "before", "_slice"], F.lit("mine")
    )
    turns = spark.createDataFrame(EDGE_CASE_TURNS, TURN_SCHEMA).withColumns(
        conflicting_columns
    )
    assert reassemble_views(
        collect_records(render_per_speaker(turns))
    ) == reference_views(EDGE_CASE_TURNS)


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = [(1, n, f"speaker{n % 3}", f"message {n}") for n in range(3000)]
    examples = collect_records(
        render_per_speaker(spark.createDataFrame(turns, TURN_SCHEMA), part_chars=2000)
    )
    assert max(len(row["text"]) for row in examples) < 2600
    assert reassemble_views(examples) == reference_views(turns)


def test_query_matches_reference_without_python_udfs_or_cartesian_joins(spark):
    input_dir = data_dir("sf0.001")
    examples = chat_perspectives(spark, input_dir)
    turns = spark.read.parquet(f"{input_dir}/conversations.parquet").collect()
    assert reassemble_views(collect_records(examples)) == reference_views(turns)
    plan = examples._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_empty_input_returns_no_examples(spark):
    assert (
        collect_records(render_per_speaker(spark.createDataFrame([], TURN_SCHEMA)))
        == []
    )
