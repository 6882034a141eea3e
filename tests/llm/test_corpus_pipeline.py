"""End-to-end tests that each stage's results carry through to the output. All texts and credentials are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from martwright.llm import bpe
from martwright.llm.queries import read_table
from tests.comparing import collect_as_dict, rows_of
from tests.llm.texts import make_df_with_conflicting_columns, make_random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = make_random_text(900, 30)


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(rows: list[tuple]) -> str:
        make_df_with_conflicting_columns(spark, rows, SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        items = make_df_with_conflicting_columns(
            spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        )
        items.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_consumes_previous_stage_output(spark, tables, tmp_path):
    clean_rows = [
        (doc_id, make_random_text(doc_id, 120), "aa", "web", 0) for doc_id in range(20)
    ]
    edge_cases = {
        20: None,
        21: "",
        22: make_random_text(22, 50, "αβγδεζ"),
        23: make_random_text(1, 120),
        24: f"{make_random_text(2, 120)} edge",
        25: f"{make_random_text(25, 40_000)} {BENCHMARK_ITEM}",
        26: f"{make_random_text(26, 99)} password=hunter2hunter2 end",
        None: make_random_text(27, 40_000),
    }
    unlabeled_rows = [
        (doc_id, text, None, None, None) for doc_id, text in edge_cases.items()
    ]
    data_dir = tables([*clean_rows, clean_rows[0], *unlabeled_rows])
    out_dir = str(tmp_path / "out")
    result = corpus_pipeline.run(spark, data_dir, out_dir)

    def read_doc_ids(stage: str) -> list:
        docs = read_table(spark, out_dir, stage)
        assert docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        return [doc_id for (doc_id,) in rows_of(docs.select("doc_id").sort("doc_id"))]

    assert read_doc_ids("language_id") == [None, 0, *range(20), 23, 24, 25, 26]
    assert read_doc_ids("near_dedup") == [None, *range(20), 25, 26]
    assert (
        read_doc_ids("decontamination")
        == read_doc_ids("secret_scan")
        == [None, *range(20), 26]
    )
    redacted = read_table(spark, out_dir, "secret_scan").where("doc_id = 26").first()
    assert (redacted.text, redacted.n_chars) == (
        f"{make_random_text(26, 99)} [REDACTED] end",
        len(redacted.text),
    )
    decoded = collect_as_dict(bpe.decode(result), "doc_id", "decoded")
    assert (
        set(decoded) == set(read_doc_ids("secret_scan")) and "hunter" not in decoded[26]
    )


def test_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).isEmpty()
