"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic benchmark items."""

from __future__ import annotations

import numpy as np
import pytest

from martwright.llm.arrays import counts_to_offsets
from martwright.llm.block_max_wand import BlockMaxIndex
from martwright.llm.decontamination import find_leaks, split_items
from martwright.llm.queries import benchmark_contamination
from tests.comparing import assert_same_rows, collect_as_dict, rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    make_random_text,
    stored,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
BENCHMARK_ITEMS = [
    (
        item_id,
        make_random_text(item_id, 12 + item_id),
        make_random_text(100 + item_id, 6),
    )
    for item_id in range(30)
]


@pytest.mark.parametrize("threshold", [1, 12, 25, 40])
def test_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 10, (40, 61)) * (rng.random((40, 61)) < 0.3)
    queries = rng.random((900, 40)) < rng.random((900, 1))
    index = BlockMaxIndex(*impacts.nonzero(), impacts[impacts > 0])
    hits = index.retrieve(
        queries.nonzero()[1], counts_to_offsets(queries.sum(axis=1)), threshold
    )
    scores = queries @ impacts
    expected_hits = zip(*(scores >= threshold).nonzero(), scores[scores >= threshold])
    assert sorted(hit for batch in hits for hit in zip(*batch)) == list(expected_hits)


def test_question_and_answer_are_verified_separately(spark):
    _, question, answer = BENCHMARK_ITEMS[20]
    edited_words = question.split()
    edited_words[15] = "other"
    texts = [
        f"{make_random_text(200, 300)} {question.upper()}?\n{answer}. {make_random_text(201, 300)}",
        f"{make_random_text(202, 50)} {question}",
        " ".join([*edited_words, answer]),
        " ".join(sorted(f"{question} {answer}".split())),
        f"{answer} {make_random_text(203, 50)}",
    ]
    leaks = find_leaks(
        make_df_with_conflicting_columns(spark, enumerate(texts)),
        make_df_with_conflicting_columns(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
    )
    expected_rows = [(0, 20, 1.0, 1.0), (1, 20, 1.0, 0.0), (2, 20, 31 / 32, 1.0)]
    assert_same_rows(leaks.drop("score"), expected_rows)


def test_detects_short_question_without_its_long_answer(spark):
    question = make_random_text(70, 12)
    answer = make_random_text(71, 50)
    items = make_df_with_conflicting_columns(
        spark, [*BENCHMARK_ITEMS, (70, question, answer)], ITEM_SCHEMA
    )
    leaked_texts = [
        question,
        " ".join(question.split()[:6]),
        " ".join(question.split()[:5]),
        answer,
    ]
    docs = make_df_with_conflicting_columns(
        spark,
        enumerate(
            f"{make_random_text(72, 99)} {text} {make_random_text(73, 99)}"
            for text in leaked_texts
        ),
    )
    expected_rows = [(0, 70, 1.0, 0.0), (1, 70, 0.5, 0.0), (3, 70, 0.0, 1.0)]
    assert_same_rows(find_leaks(docs, items).drop("score"), expected_rows)


def test_detects_half_question_overlap_of_common_words(spark):
    common_words = make_random_text(80, 6).split()
    items = [
        (item_id, f"{question} {' '.join(common_words[::-1])}", answer)
        for item_id, question, answer in BENCHMARK_ITEMS
    ]
    items.append((80, " ".join([*common_words, make_random_text(81, 6)]), "yes"))
    docs = make_df_with_conflicting_columns(
        spark, enumerate([" ".join(common_words), "yes"])
    )
    leaks = find_leaks(
        docs, make_df_with_conflicting_columns(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        leaks.selectExpr("doc_id", "item_id", "score < 0.4"), [(0, 80, True)]
    )


def test_detects_items_regardless_of_length_offset_and_index_count(spark):
    items = make_df_with_conflicting_columns(
        spark,
        [
            *BENCHMARK_ITEMS,
            (50, make_random_text(50, 64), None),
            (51, make_random_text(51, 900), ""),
        ],
        ITEM_SCHEMA,
    )
    leaked_texts = [make_random_text(50, 64), make_random_text(51, 900)]
    texts = [
        f"{make_random_text(300 + n, n)} {leaked_texts[n % 2]} {make_random_text(600 + n, 70)}"
        for n in range(140)
    ]
    docs = make_df_with_conflicting_columns(spark, enumerate(texts))
    expected_rows = [(n, 50 + n % 2, 1.0, 1.0, None) for n in range(140)]
    assert_same_rows(find_leaks(docs, items), expected_rows)
    assert_same_rows(find_leaks(docs, items, index_words=600), expected_rows)


def test_edge_case_rows(spark):
    leaked_text = " ".join(BENCHMARK_ITEMS[3][1:])
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{make_random_text(99, 80_000)} {leaked_text}"),
    ]
    docs += [(21, leaked_text), (21, leaked_text), (None, leaked_text)]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[3],
        (None, *BENCHMARK_ITEMS[3][1:]),
        (60, None, None),
        (61, "x", ""),
    ]
    leaks = find_leaks(
        make_df_with_conflicting_columns(spark, docs),
        make_df_with_conflicting_columns(spark, items, ITEM_SCHEMA),
    )
    expected_rows = [
        (doc_id, item_id) for doc_id in (20, 21, 21, None) for item_id in (3, None)
    ]
    assert_same_rows(leaks.select("doc_id", "item_id"), expected_rows)


def test_empty_tables(spark):
    assert find_leaks(
        make_df_with_conflicting_columns(spark, []),
        make_df_with_conflicting_columns(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
    ).isEmpty()
    assert find_leaks(
        make_df_with_conflicting_columns(spark, [(1, "a b")]),
        make_df_with_conflicting_columns(spark, [], ITEM_SCHEMA),
    ).isEmpty()


def test_splits_items_at_marker_or_before_last_quarter(spark):
    texts = ["Who? Why? So.", "2 + 2\nAnswer: 4", "one two three four five six", None]
    assert rows_of(
        split_items(make_df_with_conflicting_columns(spark, enumerate(texts))).select(
            "question", "answer"
        )
    ) == [
        ("Who? Why?", " So."),
        ("2 + 2\nAnswer:", " 4"),
        ("one two three four five", " six"),
        ("", ""),
    ]


def test_job_flags_exactly_the_contaminated_sample_documents(spark, small_dir):
    items = [text.split() for (text,) in stored(small_dir, "benchmark", "text")]
    is_contaminated = collect_as_dict(
        benchmark_contamination(spark, small_dir), "doc_id", "contaminated"
    )
    assert any(is_contaminated.values())
    for doc_id, text in stored(small_dir, "documents", "doc_id", "text"):
        normalized = " ".join(text.split())
        if any(" ".join(item) in normalized for item in items):
            assert is_contaminated[doc_id]
        elif is_contaminated[doc_id]:
            assert any(
                " ".join(item[n : n + 8]) in normalized
                for item in items
                for n in range(len(item) - 7)
            )
