"""Tests for chat formatting and lossless round-trip parsing. All turns are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import to_multiset, collect_tuples
from tillhouse.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    parse_turns,
)
from tillhouse.sources.scratch import materialize

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate({}, ("<|start|>", "<|sep|>", "<|end|>"), "<|more|>")


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (n is None, n or 0, role or "", s or "")
            for c, n, role, s in rows
            if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), hashes[0], len(assistant_text), hashes[1])
        )
    return expected


def test_merges_adjacent_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        ("user", "😀"),
        ("assistant", "a</s>"),
        ("assistant", "b\\"),
        ("tool", "c"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    [(*_, text, loss_spans)] = collect_tuples(
        format_conversations(table(spark, rows, TURNS_SCHEMA))
    )

    assert text == r"[INST]😀[/INST]<s>a<\/s>[MORE]b\\</s>[ROLE]tool[SAYS]c[/ROLE]"
    assert [text[span["start"] :][: span["length"]] for span in loss_spans] == [
        r"a<\/s>",
        r"b\\",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CUSTOM_TEMPLATE], ids=["default", "other"]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, rng, template):
    control_strings = template.control_strings
    fragments = [*control_strings, *(s[1:] for s in control_strings), *"<[\\\n\r $é😀"]

    def generate_text() -> str | None:
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=5))] * 6])

    roles = ["user", "assistant", "assistant", "system"]
    turn_numbers = [None, *range(-3, 12)]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice(turn_numbers),
            rng.choice([*roles, generate_text()]),
            generate_text(),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </s> " * 300_000)]
    formatted = format_conversations(
        table(spark, rows, TURNS_SCHEMA), template, section_turns=4
    )
    digests = digest_conversations(formatted, template).drop("formatted_chars")
    assert to_multiset(digests) == to_multiset(compute_expected_digests(rows))


def test_long_conversation_is_distributed_without_python_udfs(
    spark, many_partitions, capsys
):
    turns = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' role", "'hi' text"
    )
    formatted = format_conversations(turns)
    assert max(to_multiset(formatted.select(F.spark_partition_id())).values()) <= 12

    digest_conversations(formatted).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    "number", ["id % 2", "bigint(NULL)"], ids=["repeated", "absent"]
)
def test_section_size_is_bounded_with_duplicate_or_null_turn_numbers(
    spark, many_partitions, number
):
    columns = (
        "bigint(NULL) AS conv_id",
        f"{number} AS turn",
        "'user' AS role",
        "'hi' AS text",
    )
    formatted = format_conversations(
        spark.range(1050).selectExpr(*columns), section_turns=100
    )
    sizes = formatted.select("section", F.size(parse_turns(F.col("text"))))
    assert to_multiset(sizes) == to_multiset(
        [*((section, 100) for section in range(10)), (10, 50)]
    )


def test_short_conversation_has_one_section_regardless_of_turn_numbers(spark):
    rows = [(1, n, "user", text) for n, text in zip([-5000, 7, 1 << 40, None], "abcd")]
    formatted = format_conversations(table(spark, rows, TURNS_SCHEMA), section_turns=4)
    assert collect_tuples(formatted.drop("loss")) == [
        (1, 0, False, "[INST]a[MORE]b[MORE]c[MORE]d[/INST]")
    ]


def test_digest_does_not_shuffle_single_section_conversations(spark, many_partitions):
    turns = spark.range(600).selectExpr(
        "id div 3 conv_id", "id turn", "'user' role", "'hi' text"
    )
    materialized = materialize(
        format_conversations(turns).repartitionByRange(4, "conv_id")
    )
    partition_assignments = [
        to_multiset(df.select("conv_id", F.spark_partition_id()))
        for df in (materialized, digest_conversations(materialized))
    ]
    assert partition_assignments[0] == partition_assignments[1]


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(
        format_conversations(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
