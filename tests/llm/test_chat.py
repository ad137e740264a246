"""Round-trip tests for conversation formatting. Turns defined in this module are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from creditloom.llm import tables
from creditloom.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)
from tests.llm.brute_force import sha256
from tests.llm.corpora import to_multiset, read_table_rows

EDGE_CASE_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<|im_nl|>",
    "<\\|",
    "<",
    "\\",
    "|",
    "\n",
]


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.coalesce(3).selectExpr("*", "0 AS part", "0 AS turns", "0 AS formatted")


def expected_digests(rows):
    sorted_rows = sorted(
        (str(conv_id), turn is not None, turn, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[-1]):
        messages = [row[3:5] for row in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(full_text.encode()), len(
            loss_text
        ), sha256(loss_text.encode())


def test_template_merges_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    messages = [
        ("user", "Hi"),
        ("user", None),
        ("assistant", "𝄞 <|im_end|>"),
        ("assistant", "Bye"),
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(messages)]
    row = format_conversations(turns(spark, rows[::-1])).first()
    assert row.formatted == (
        "<|im_start|>user\nHi<|im_sep|><|im_end|>\n"
        "<|im_start|>assistant\n𝄞 <\\|im_end|><|im_sep|>Bye<|im_end|>\n"
    )
    loss_texts = [row.formatted[span.start :][: span.length] for span in row.loss_spans]
    assert loss_texts == ["𝄞 <\\|im_end|>", "Bye"]


@pytest.mark.parametrize("turns_per_part", [1024, 7])
def test_round_trip_preserves_edge_cases_and_injected_special_tokens(
    spark, as_if_large, turns_per_part
):
    rng = random.Random(1)

    def generate_text():
        return "".join(
            rng.choices(
                [*EDGE_CASE_FRAGMENTS, "a", "é𝄞", "\r", "$1", " "], k=rng.randrange(7)
            )
        )

    roles = ["user", "assistant", "assistant", None, "", "a\nb", "<|im_nl|>", "x<"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-2, 9)]),
            role,
            generate_text() or None,
        )
        for role in rng.choices(roles, k=600)
    ]
    rows += [
        *rows[:50],
        (99, 0, "assistant", "<" + "\\" * 20_000 + "|" + "long " * 200_000),
    ]
    rows += [
        (100, turn, rng.choice(roles[:3]), generate_text()) for turn in range(2500)
    ]
    rows += [(101, None, "assistant", "again")] * 2500
    formatted = format_conversations(turns(spark, rows), turns_per_part=turns_per_part)
    assert (
        formatted.agg(F.max(F.size(parse_turns(F.col("formatted"))))).first()[0]
        == turns_per_part
    )
    digests = compute_conversation_digests(formatted).drop("formatted_chars")
    assert to_multiset(digests) == to_multiset(list(expected_digests(rows)))


def test_long_conversation_digest_avoids_collect_list(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é {turn}") for turn in range(200)
    ]
    format_conversations(turns(spark, rows), turns_per_part=10).write.parquet(
        f"{tmp_path}/parts"
    )
    digests = compute_conversation_digests(spark.read.parquet(f"{tmp_path}/parts"))
    assert to_multiset(digests) == to_multiset(
        compute_conversation_digests(format_conversations(turns(spark, rows)))
    )
    assert "collect_list" not in digests._jdf.queryExecution().executedPlan().toString()


def test_empty_input_produces_no_digests(spark):
    assert compute_conversation_digests(
        format_conversations(turns(spark, []))
    ).isEmpty()


def test_formats_sample_conversations_without_python_udfs(spark, small_dir):
    rows = read_table_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    formatted = format_conversations(tables.read(spark, small_dir, "conversations"))
    digests = compute_conversation_digests(formatted)
    assert to_multiset(digests.drop("formatted_chars")) == to_multiset(
        list(expected_digests(rows))
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
