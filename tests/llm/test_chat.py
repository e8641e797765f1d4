"""Tests for chat formatting and auditing. All chat turns are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from skyledger.llm import chat
from skyledger.llm.chat import audit_conversations, format_conversations
from skyledger.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    TurnParser,
)
from tests.builders import make_df, values
from tests.llm.samples import get_executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
HEADER_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("<|start|>user\n", "<|end|>", ("assistant",)),
        "assistant": Role(
            "<|start|>assistant\n", "<|end|>", ("user",), True, True, True
        ),
    },
    first=("user",),
    reserved=("<|start|>",),
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_turns_with_delimiters_escaping_and_loss_mask(spark):
    turns = [(1, 7, "assistant", "a\\b</s>"), (1, 3, "user", "Hi [INST]")]
    segments = format_conversations(make_df(spark, TURNS_SCHEMA, turns))
    assert values(segments, "segment_no", "text", "loss", "violation") == [
        (0, "[INST]", False, None),
        (1, "Hi [\\INST]", False, None),
        (2, "[/INST]", False, None),
        (3, "<s>", False, None),
        (4, "a\\\\b<\\/s>", True, None),
        (5, "</s>", False, None),
    ]
    assert "Python" not in get_executed_plan(
        segments
    ) and "collect_list" not in get_executed_plan(segments)


def test_template_can_include_closing_delimiter_in_loss(spark):
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, 0, "user", "q"), (1, 1, "assistant", "<|start|>")]
    )
    loss_segments = format_conversations(turns_df, HEADER_TEMPLATE).filter("loss")
    assert values(loss_segments, "segment_no", "text") == [
        (4, "<\\|start|>"),
        (5, "<|end|>"),
    ]


@pytest.mark.parametrize("block_turns", [1, 2, 256])
def test_state_machine_flags_invalid_turns(spark, block_turns):
    role_sequences = [
        "system user assistant tool tool assistant user",
        "assistant user",
        "user assistant assistant user system",
        "user narrator user",
        "system",
    ]
    turns = [
        (n, t, role, "")
        for n, seq in enumerate(role_sequences)
        for t, role in enumerate(seq.split(), -2)
    ]
    segments = format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), block_turns=block_turns
    )
    violations = segments.filter("kind = 'text' AND violation IS NOT NULL")
    assert values(
        violations.selectExpr("conv_id", "segment_no DIV 3", "violation")
    ) == [
        (1, 0, "out_of_order"),
        (2, 2, "out_of_order"),
        (2, 4, "out_of_order"),
        (3, 1, "unknown_role"),
        (4, 0, "unfinished"),
    ]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    controls = template.control_strings
    parts = [
        *controls,
        *(c[:end] for c in controls for end in (1, -1)),
        *(c[1:] for c in controls),
    ]
    parts += ["\\", "\\\\", "\n", "$0", "é\U0001f327", " "]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(100)
        for turn in range(300 if conv_id == 0 else 6)
    ]
    segments = format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), template, block_turns=16
    )
    actual = []
    for conv_id, group in groupby(
        values(segments, "conv_id", "segment_no", "text"), lambda r: r[0]
    ):
        text, parser = "".join(segment for _, _, segment in group), TurnParser(template)
        chunks = (text[start : start + 5] for start in range(0, len(text), 5))
        parsed_turns = (turn for chunk in chunks for turn in parser.feed(chunk))
        actual += [
            (conv_id, turn_no, *turn) for turn_no, turn in enumerate(parsed_turns)
        ]
    assert actual == turns


def test_audit_orders_edge_case_rows_deterministically(spark):
    long_text = "é</s>" * 300_000
    turns = [(1, None, "assistant", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    turns += [(1, 2**63 - 1, "assistant", long_text)] * 2
    turns += [(None, 1, None, None), (None, 0, "user", "")]
    extra_cols = ("key", "loss", "position", "state", "kind")
    turns_df = make_df(spark, TURNS_SCHEMA, turns).withColumns(
        {name: lit("mine") for name in extra_cols}
    )
    audit = audit_conversations(format_conversations(turns_df))
    transcript = f"user\na\nuser\nb\nassistant\n{long_text}\nassistant\n{long_text}\nassistant\nlast\n"
    assert values(audit) == [
        (None, 2, sha256("user\n\n\n\n"), 0, sha256(""), 32, 1),
        (
            1,
            5,
            sha256(transcript),
            3_000_004,
            sha256(2 * long_text + "last"),
            3_600_053,
            3,
        ),
    ]


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_splitting_skewed_turn_numbers_preserves_order(
    spark, setting, broadcast_threshold
):
    roles = ("user", "assistant")
    turns = [(None, None, roles[n % 2], f"text {n % 70}") for n in range(200)]
    turns += [(1, 3, "user", "again")] * 200
    turns += [(n % 3, 4 * n, roles[n % 2], f"text {n}") for n in range(200)]
    turns_df = make_df(spark, TURNS_SCHEMA, turns).repartition(5)
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold):
        actual = values(format_conversations(turns_df, block_rows=32))
        blocks = chat._split_oversized_blocks(
            chat._assign_block_keys(turns_df, 256), 32
        )
        assert max(values(blocks.groupBy("key").count(), "count")) == 32
    assert actual == values(format_conversations(turns_df)) and len(actual) == 3 * len(
        turns
    )


def test_audit_is_independent_of_partitioning(spark):
    roles = ("user", "assistant")
    turns = [(n, t, roles[t % 2], f"{n} {t}") for n in (1, 5, 400) for t in range(n)]
    segments = format_conversations(make_df(spark, TURNS_SCHEMA, turns))
    audit = audit_conversations(segments)
    assert values(audit, "conv_id", "n_turns") == [(1, 1), (5, 5), (400, 400)]
    assert values(audit_conversations(segments.repartition(5))) == values(audit)


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize(
    ("role", "complaint"),
    [
        (Role("<u>", "</u>", ("nobody",)), "does not declare"),
        (Role("<u>", "##", ()), "can overlap"),
        (Role("<u>", "\n", ()), "two characters"),
        (Role("[ROLE]", "</u>", ()), "of its own"),
    ],
)
def test_rejects_template_that_cannot_round_trip(role, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(HEADER_TEMPLATE, roles={"user": role})
