"""Test chat formatting. All turns are synthetic, and several attempt to inject control tokens."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, sha256, with_clashing_columns
from tests.support import as_dicts, read_input_rows
from wagelens.llm import chat
from wagelens.llm.queries import read_corpus_table
from wagelens.sources.tables import create_local_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_text_turns(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, TURNS_SCHEMA)
    ).withColumn("parts", chat.text_parts(F.col("text")))


def test_attachments_render_as_placeholders_in_order(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "text", "text": "😀 <|image|>?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "A cat."},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "image"},
        None,
    ]
    rows = [(7, 1, "assistant", answer), (7, 0, "user", question), (7, 2, "user", None)]
    turns = create_local_dataframe(
        spark,
        rows,
        f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>",
    )
    [row] = as_dicts(chat.format_conversations(turns))
    assert row["text"] == (
        "<|im_start|>user\n<|image|>\n😀 <\\|image|>?\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\nA cat.\n<|document|>\n<|image|>\n<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_mask"]] == [
        "A cat.",
        "",
    ]
    assert [
        (row["text"][a["start"] : a["end"]], a["uri"], a["tokens"])
        for a in row["attachments"]
    ] == [
        ("<|image|>", "cat.png", 6),
        ("<|audio|>", "purr.wav", 38),
        ("<|document|>", "cats.pdf", 768),
        ("<|image|>", None, 1),
    ]
    assert row["attachment_tokens"] == 813


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(8)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_end|>\n",
        "<|im_start|>assistant",
        "\n",
        "%0A",
        "%",
        "$1",
        "é",
        "😀",
        " ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = [
        (
            n % 40,
            n,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(600)
    ]
    rows += [(40, 0, "assistant", "<" + "\\" * 100_000 + "|" + "long " * 100_000)]
    formatted = chat.format_conversations(
        make_text_turns(spark, rng.sample(rows, len(rows))), turns_per_segment=3
    )
    assert formatted.count() == 40 * 5 + 1
    for conv_id, digest in collect_by_id(chat.digest_conversations(formatted)).items():
        turns = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert digest["n_turns"] == len(turns)
        assert digest["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (digest["loss_chars"], digest["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )


def test_large_turn_numbers_do_not_split_conversation(spark):
    turns = make_text_turns(
        spark, [(1, 1_000, "user", "Why?"), (1, 2_000, "assistant", "Because.")]
    )
    for options in ({}, {"turns_per_segment": 2}):
        assert chat.format_conversations(turns, **options).count() == 1
    assert (
        chat.format_conversations(
            make_text_turns(spark, [(1, n, "user", "") for n in range(3_000)])
        ).count()
        == 1
    )


def test_sample_conversation_digests_match_reference(spark, small_data):
    expected = {}
    for row in sorted(
        read_input_rows(small_data, "conversations"), key=lambda row: row["turn"]
    ):
        turn_texts, loss_texts = expected.setdefault(row["conv_id"], ([], []))
        turn_texts.append(f"{row['role']}\n{row['text'] or ''}\n")
        loss_texts.append(row["text"] or "" if row["role"] == "assistant" else "")
    turns = read_corpus_table(spark, small_data, "conversations").withColumn(
        "parts", chat.text_parts(F.col("text"))
    )
    digests = collect_by_id(chat.digest_conversations(chat.format_conversations(turns)))
    assert {
        conv_id: [row["turns_sha256"], row["loss_sha256"]]
        for conv_id, row in digests.items()
    } == {
        conv_id: [sha256(*texts) for texts in digest_inputs]
        for conv_id, digest_inputs in expected.items()
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    rows += [(None, 2, "assistant", "twice")] * 2
    [digest] = as_dicts(
        chat.digest_conversations(
            chat.format_conversations(make_text_turns(spark, rows))
        )
    )
    assert digest["turns_sha256"] == sha256(
        "\n\nuser\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\nuser\nlast\n"
    )
    assert digest["loss_sha256"] == sha256("twicetwice")


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    digests = chat.digest_conversations(
        chat.format_conversations(make_text_turns(spark, []))
    )
    assert digests.count() == 0
    assert "Python" not in digests._jdf.queryExecution().analyzed().toJSON()
