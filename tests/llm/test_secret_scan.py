"""Test secret patterns and sliding-window entropy against plain Python. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from martwright.llm.queries import document_secrets
from martwright.llm.secret_scan import find_secrets, peak_entropy, redact_secrets
from tests.comparing import assert_same_rows, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, make_df_with_conflicting_columns, stored

RANDOM_KEY = "q7Zp2LxV9mKd4RtY8wBn3HsJ"
ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
# Secret kind -> (pattern, capture group to check, minimum length of that group).
RULES = {
    "assign": (ASSIGNMENT, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def expected(rows: list[tuple]) -> list[tuple]:
    expected_rows = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        expected_rows.append(
            (
                doc_id,
                *map(serialized.count, RULES),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return expected_rows


def test_patterns_on_edge_case_and_very_long_texts(spark, tmp_path):
    parts = ["token", "PassWord", "api_key", "ſecret", "toKen", "=", ": ", '"']
    parts += ["AKIA", "0123abcd" * 2, "B7QX42", "😀", "é", " ", "\n", "f", "1"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefghij", "é token=abcdefgh " * 20_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    make_df_with_conflicting_columns(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        document_secrets(spark, str(tmp_path)).drop("spans"), expected(rows)
    )


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    alphabets = [RANDOM_KEY[: rng.randint(1, 24)] for _ in range(60)]
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(8, 90))) for alphabet in alphabets
    ]

    def compute_entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    actual_rows = rows_of(
        make_df_with_conflicting_columns(spark, enumerate(tokens)).select(
            peak_entropy(F.col("text"), 8)
        )
    )
    expected_entropies = [
        max(compute_entropy(token[i : i + 8]) for i in range(len(token) - 7))
        for token in tokens
    ]
    assert [entropy for (entropy,) in actual_rows] == pytest.approx(
        expected_entropies, abs=1e-9
    )


def test_reports_high_entropy_tokens_by_narrowest_charset_unless_allowlisted(spark):
    cases = {
        f"é😀 {RANDOM_KEY}.": [("entropy_base64", 3, 27)],
        "a" * 100 + RANDOM_KEY: [("hex", 0, 100), ("entropy_base64", 0, 124)],
        "k 9f3c7a1e5b8d2046c1a7e3": [("entropy_hex", 2, 24)],
        "JBSW3DPE7HK4ZXQM2VRT6N": [("entropy_base32", 0, 22)],
        "k7x2m9qk4z7wx3m8r2tq": [("entropy_base36", 0, 20)],
        "uncharacteristically thequickbrownfoxjumps2024": [],
        "1a1a1a1a1a1a1a1a1a1a1a1a": [],
        "3f2b8c1e-9d47-4a6b-b5e0-7c81d2f9a634": [],
        "quickBrownFoxJumpsOverLazyDog2 /usr/local/share/zigzag_backup-2024": [],
        f"sha256-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE 90817263544536271809": [],
        "token=example_value": [("assign", 0, 19)],
    }
    actual_rows = rows_of(
        find_secrets(make_df_with_conflicting_columns(spark, enumerate(cases))).select(
            "text", "secrets"
        )
    )
    assert {
        text: [tuple(span.values()) for span in spans] for text, spans in actual_rows
    } == cases


@pytest.mark.parametrize(
    "symbols", ["abcdef", ascii_uppercase, ascii_lowercase, ascii_letters + "+/"]
)
def test_redacts_random_keys_of_each_charset(spark, symbols):
    # Synthetic, randomly generated keys.
    rng = random.Random(2)
    min_recall_by_length = {20: 0.85, 24: 0.95, 32: 0.99}
    keys = [
        (n, "".join(rng.choices(symbols + digits, k=n)))
        for n in min_recall_by_length
        for _ in range(1000)
    ]
    redacted = redact_secrets(
        make_df_with_conflicting_columns(spark, keys), mask="#"
    ).where("text = '#'")
    redacted_counts = Counter(
        length for (length,) in rows_of(redacted.select("doc_id"))
    )
    assert all(
        redacted_counts[length] >= 1000 * min_recall
        for length, min_recall in min_recall_by_length.items()
    ), redacted_counts


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    cases = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (f'é token = "{"0f" * 20}" 😀 {RANDOM_KEY}', 'é #" 😀 #'),
        (f"secret:x.{'0f' * 16}.AKIA{'B' * 12}.y end", "# end"),
        ("ü passwd=abcdefgh " * 20_000, "ü # " * 20_000),
    ]
    docs = make_df_with_conflicting_columns(spark, enumerate(text for text, _ in cases))
    redacted = redact_secrets(docs, mask="#")
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("doc_id", "text"), list(enumerate(text for _, text in cases))
    )


def test_empty_table(spark):
    assert redact_secrets(
        find_secrets(make_df_with_conflicting_columns(spark, []))
    ).isEmpty()


def test_job_scans_sample_documents_without_python_udfs_or_shuffle(spark, small_dir):
    result = document_secrets(spark, small_dir)
    rows = stored(small_dir, "documents", "doc_id", "text")
    assert_same_rows(result.drop("spans"), expected(rows))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
