"""Round-trip tests for chat example formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from newslake.llm.chat import audit_examples, expand_prefix_targets, parse_turns
from newslake.llm.tables import CORPUS_TABLES
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import get_final_plan, make_df, collect_dicts, collect_sorted_tuples


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, CORPUS_TABLES["conversations"], rows),
        "turns",
        "whole",
        "n_turns",
        "last",
    )


def test_emits_one_example_per_assistant_turn_with_full_prefix(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "a<|im_end|>"),
        (1, 2, "assistant", "b"),
        (1, 3, "user", "Bye"),
    ]
    first_example = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    examples = collect_sorted_tuples(
        expand_prefix_targets(make_turns_df(spark, rows[::-1]))
    )
    assert [
        (n_turns, text, text[start:end]) for _, n_turns, text, start, end in examples
    ] == [
        (2, first_example, "a<\\|im_end|>"),
        (3, first_example + "<|im_start|>assistant\nb<|im_end|>\n", "b"),
    ]


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|break|>",
        "<\\|",
        "$1",
        "😀",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def generate_role():
        return rng.choice(
            ["user", "assistant", "assistant", None, generate_adversarial_text()]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *(generate_adversarial_text() for _ in range(600)),
    ]
    rows = [
        (
            rng.choice([0, rng.randrange(80)]),
            rng.choice([None, *range(9)]),
            generate_role(),
            text,
        )
        for text in texts[::-1]
    ]
    rows = [
        (99, *row[1:]) if len(row[3] or "") > 10_000 else row for row in rows
    ] + rows[:30]
    conversations = {}
    for conv_id, _, _, *turn in sorted(
        (c, t is None, t or 0, role or "", text or "") for c, t, role, text in rows
    ):
        conversations.setdefault(conv_id, []).append(dict(zip(("role", "text"), turn)))

    examples_df = expand_prefix_targets(
        make_turns_df(spark, [*rows, (None, 0, "assistant", "lost")]), keep_tail=True
    )
    for row in collect_dicts(
        examples_df.withColumn("turns", parse_turns(F.col("text")))
    ):
        assert row["turns"] == conversations[row["conv_id"]][: row["n_turns"]]
        assert (
            row["text"].count("<|im_start|>")
            == row["text"].count("<|im_end|>")
            == row["n_turns"]
        )

    def build_expected_audit_row(conv_id, turns):
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        target_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        ]
        return conv_id, len(turns), digests[0], len(target_text), digests[1]

    audit_df = audit_examples(examples_df)
    assert collect_sorted_tuples(audit_df.drop("formatted_chars")) == [
        build_expected_audit_row(*item) for item in conversations.items()
    ]
    assert get_final_plan(audit_df).count("Exchange hashpartitioning") == 1


def test_splitting_long_conversation_across_tasks_yields_same_examples(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns_df = make_turns_df(
        spark,
        [
            (max(n // 4, 24), n, ["user", "assistant"][n % 3 % 2], f"é {n}")
            for n in range(300)
        ],
    )
    split_df = expand_prefix_targets(turns_df, keep_tail=True, turns_per_task=7)
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(
        expand_prefix_targets(turns_df, keep_tail=True)
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    split_df.where("conv_id = 24").select(F.spark_partition_id())
                )
            )
        )
        > 3
    )


def test_empty_input_yields_no_examples(spark):
    assert audit_examples(expand_prefix_targets(make_turns_df(spark, []))).isEmpty()
