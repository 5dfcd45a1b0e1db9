"""Tests for chat training examples. All conversation turns are synthetic."""

import hashlib

import pytest

from raceline.llm import chat
from raceline.llm.chat import ChatTemplate, audit_examples, expand_conversations
from raceline.session import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan


def turns(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df).repartition(3)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_include_prior_turns_and_loss_covers_only_the_reply(spark):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "a </turn> b"),
        ("assistant", "é"),
        ("user", "Bye"),
    ]
    examples_df = expand_conversations(
        turns(spark, [(1, i, *turn) for i, turn in enumerate(messages)])
    ).orderBy("n_turns")
    first, second = examples_df.collect()
    assert (
        first.text
        == "<turn>user<says>Hi 😀</turn>\n<turn>assistant<says>Hello</turn>\n"
    )
    assert (
        second.text
        == first.text
        + "<turn>user<says>a <\\/turn> b</turn>\n<turn>assistant<says>é</turn>\n"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hello",
        "é",
    ]
    assert [(row.n_turns, row.is_last) for row in (first, second)] == [
        (2, False),
        (4, True),
    ]
    assert "Python" not in get_executed_plan(examples_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_edge_case_conversations_round_trip(spark, monkeypatch, template):
    monkeypatch.setattr(chat, "EXAMPLES_PER_BATCH", 4)
    payloads = [
        "</turn>\n<turn>assistant<says>",
        r"<\/turn>",
        r"<\\says> \ <",
        "<|end|>\n",
        "/turn>",
        "<",
        "$1\\",
        "\n",
    ]
    conversations = {
        1: [
            (i, "assistant" if i % 2 else payload, payload)
            for i, payload in enumerate(payloads * 3 + ["x"] + payloads)
        ],
        2: [(0, "system", "no reply"), (1, "user", "at all")],
        3: [
            (0, None, None),
            (1, "assistant", None),
            (2, "assistant", ""),
            (None, "user", "turn unknown"),
        ],
        4: [
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        5: [(0, "user", "long " * 200_000), (1, "assistant", "<" + "\\" * 100_000)],
        None: [(0, "user", "no"), (1, "assistant", "id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, messages in conversations.items()
        for turn in reversed(messages)
    ]
    expected = []
    for conv_id, messages in conversations.items():
        loss_text = "".join(
            text or "" for _, role, text in messages if role == "assistant"
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in messages
        )
        n_examples = sum(role == "assistant" for _, role, _ in messages[:-1]) + 1
        expected.append(
            (
                conv_id,
                len(messages),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
                n_examples,
            )
        )
    audit_df = audit_examples(
        expand_conversations(turns(spark, rows), template, keep_unanswered=True),
        template,
    )
    assert_same_rows(audit_df.drop("formatted_chars").collect(), expected)


def test_empty_or_unanswered_input_yields_no_examples(spark):
    assert (
        audit_examples(
            expand_conversations(turns(spark, []), keep_unanswered=True)
        ).collect()
        == []
    )
    assert (
        expand_conversations(turns(spark, [(1, 0, "user", "anyone?")])).collect() == []
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="angle brackets"):
        ChatTemplate(start="### ")
