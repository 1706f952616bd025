"""Test pigeonhole matching against brute-force edit distance. Benchmark items and documents are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    make_dirty_input,
    with_clashing_columns,
)
from tests.llm.test_building_blocks import reference_edit_distances
from tests.support import as_dicts, as_tuples, read_input_rows
from wagelens.llm import decontamination
from wagelens.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from wagelens.llm.queries import benchmark_contamination
from wagelens.sources.tables import create_local_dataframe


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(max_edit_percent=35, block_bytes=500)]
)
def test_finds_all_matches_within_max_edit_distance(spark, settings):
    rng = random.Random(6)
    items = [generate_text(rng, num_words) for num_words in (4, 5, 9, 14, 15, 30, 90)]
    texts = list(EDGE_CASE_TEXTS[:-1])
    for item in items * 8:
        num_edits = rng.randint(0, len(item.split()) // 2)
        texts.append(
            f"{generate_text(rng, rng.randint(0, 20))} {apply_random_edits(rng, item, num_edits)} {generate_text(rng, rng.randint(0, 2))}"
        )
    expected = {}
    for item_id, item in enumerate(map(split, items)):
        for doc_id, words in enumerate(map(split, texts)):
            distances = reference_edit_distances(item, words)
            if 100 * min(distances) <= settings.max_edit_percent * len(item):
                expected[doc_id, item_id] = (
                    min(distances),
                    distances.index(min(distances)),
                )
    benchmark = create_local_dataframe(spark, enumerate(items), BENCHMARK_SCHEMA)
    matches = as_dicts(
        find_benchmark_items(
            make_dirty_input(make_documents(spark, texts)), benchmark, settings
        )
    )
    assert {
        (row["doc_id"], row["item_id"]): (row["distance"], row["end_word"])
        for row in matches
    } == expected
    assert len(matches) == len(expected) > 20


def test_handles_edge_case_items_and_formatting(any_spark):
    question = "Which river flows through Évora in spring?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, " ?! "),
        (None, "an item without any id"),
    ]
    benchmark = with_clashing_columns(
        create_local_dataframe(any_spark, items, BENCHMARK_SCHEMA)
    )
    texts = [
        "WHICH river, flows\nthrough éVORA in spring",
        "Which river flows",
        "through Évora in spring?",
        None,
    ]
    docs = make_documents(
        any_spark, [*texts, "ab " * 50_000 + "An item without any ID."]
    ).coalesce(1)
    flagged = collect_by_id(flag_contaminated(docs, benchmark))
    assert [
        [match["item_id"] for match in flagged[n]["matches"]] for n in range(5)
    ] == [[1], [], [], [], [None]]
    assert collect_by_id(
        drop_contaminated(with_clashing_columns(docs), benchmark)
    ).keys() == {1, 2, 3}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5


def test_prefix_shared_by_all_items_does_not_generate_candidates(spark):
    rng = random.Random(7)
    prefix = "which of the following is"

    def generate_words(count):
        return " ".join(f"w{rng.randrange(50_000)}" for _ in range(count))

    items = [f"{prefix} {generate_words(rng.randint(8, 30))}" for _ in range(10_000)]
    index = decontamination._PieceIndex(
        pa.table({"item_id": range(len(items)), "text": items}), 20
    )
    texts = [
        f"{generate_words(100)} {prefix} {generate_words(100)}" for _ in range(200)
    ]
    hashes = decontamination._split_words(pa.array(texts)).hashes()
    num_candidates = sum(
        (index._hashes == piece_hash).sum() for _, piece_hash in index.hits(hashes)
    )
    assert num_candidates < len(texts)
    docs = make_documents(
        spark, [*texts, f"{generate_words(9)} {apply_random_edits(rng, items[77], 2)}"]
    )
    matches = find_benchmark_items(
        docs, create_local_dataframe(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert as_tuples(matches.select("doc_id", "item_id")) == [(200, 77)]


def test_logs_item_that_removes_large_fraction_of_corpus(spark, caplog):
    docs = make_documents(spark, ["The cat.", "At the door.", "A dog."])
    benchmark = create_local_dataframe(spark, [(8, "The")], BENCHMARK_SCHEMA)
    assert collect_by_id(drop_contaminated(docs, benchmark)).keys() == {2}
    assert "benchmark item 8 alone removes 2 documents" in caplog.text
    assert as_tuples(
        decontamination.count_by_item(find_benchmark_items(docs, benchmark))
    ) == [(8, 2, 2)]


def test_finds_items_with_unicode_punctuation_and_cjk_text(spark):
    items = [(1, "What's the \"river's\" name?"), (2, "春天哪条河流经这座古城?")]
    texts = [
        "Quiz:\u00a0What’s the “ri\u00adver’s” name—think!",
        "他问道：春天哪条河流经这座古城？没有人知道。",
        "他问道春天哪条江流经这座老城没有人知道",
        "他问道秋天哪条江流经这座老城没有人知道",
    ]
    rows = collect_by_id(
        find_benchmark_items(
            make_documents(spark, texts),
            create_local_dataframe(spark, items, BENCHMARK_SCHEMA),
        )
    )
    matches = {
        n: (row["item_id"], row["distance"], row["first_word"])
        for n, row in rows.items()
    }
    assert matches == {0: (1, 0, 1), 1: (2, 0, 3), 2: (2, 2, 3)}


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    items = [
        " ".join(split(row["text"]))
        for row in read_input_rows(medium_data, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(split(row["text"]))
        for row in read_input_rows(medium_data, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        n: row["contaminated"]
        for n, row in collect_by_id(benchmark_contamination(spark, medium_data)).items()
    } == expected
