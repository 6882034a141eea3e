"""Test Kneser-Ney models against the textbook recursion, and language identification on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm.kneser_ney import ALPHABET_SIZE, compute_surprisals
from martwright.llm.language_id import LanguageIdentifier
from martwright.llm.queries import document_languages, read_table
from tests.comparing import assert_same_rows, collect_as_dict, rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    make_random_text,
    stored,
)

SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "abcdef", "bb": "cdefgh"}


def make_labeled_samples(seeds: range, num_words: int) -> list[tuple[str, str]]:
    return [
        (make_random_text(seed, num_words, ALPHABETS[lang]), lang)
        for seed in seeds
        for lang in ALPHABETS
    ]


def make_synthetic_language_texts(
    language_seed: int, seeds: range, num_words: int
) -> list[str]:
    """Generate texts in a synthetic language. Languages share an alphabet but have their own syllables."""
    rng = random.Random(language_seed)
    syllables = ["".join(rng.choices("abcdefghijklmnop", k=2)) for _ in range(40)]
    vocabulary = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(3000)
    ]
    return [
        " ".join(random.Random(seed).choices(vocabulary, k=num_words)) for seed in seeds
    ]


def trigrams(text: str) -> list[str]:
    return [
        f"  {word} "[i : i + 3] for word in text.split() for i in range(len(word) + 1)
    ]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 3
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropy_matches_interpolated_recursion(spark):
    train_text = make_random_text(1, 80, "abcde")
    test_text = make_random_text(2, 30, "abcdez")
    identifier = LanguageIdentifier.fit(
        make_df_with_conflicting_columns(spark, [(train_text, "aa")], SCHEMA), order=3
    )
    counts = Counter(trigrams(train_text))
    surprisals = [
        -math.log2(reference_probability(counts, ngram))
        for ngram in trigrams(test_text)
    ]
    noisy_text = test_text.upper().replace(" ", ", 1\n", 5).replace(" ", "-", 9)
    predictions = identifier.verdicts(pa.array([test_text, noisy_text]))
    assert predictions["cross_entropy"].to_pylist() == pytest.approx(
        [np.mean(surprisals)] * 2
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    identifier = LanguageIdentifier.fit(
        make_df_with_conflicting_columns(
            spark, make_labeled_samples(range(5), 99), SCHEMA
        ),
        max_ngrams=90,
    )
    assert sum(len(model.grams) for model in identifier.models.values()) == 90
    for context in ("    ", "  cd", "zzzz"):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(ALPHABET_SIZE)],
            np.uint32,
        )
        assert np.exp2(
            -compute_surprisals([identifier.models["aa"]], ngrams)
        ).sum() == pytest.approx(1)


def test_models_too_large_to_broadcast_give_same_predictions(spark):
    train_df = make_df_with_conflicting_columns(
        spark, make_labeled_samples(range(150), 20), SCHEMA
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        make_random_text(1, 20_000),
        *(text for text, _ in make_labeled_samples(range(140, 170), 20)),
    ]
    docs = make_df_with_conflicting_columns(spark, enumerate(texts)).withColumns(
        {"totals": F.lit(1), "rare": F.lit(2)}
    )
    broadcast_identifier, join_identifier = (
        LanguageIdentifier.fit(
            train_df, false_rejection=0.3, broadcast_ngrams=broadcast_limit
        )
        for broadcast_limit in (1_000_000, 500)
    )
    assert (
        join_identifier.models.frequent.bits.size
        == 500
        < join_identifier.models.terms.count()
    )
    assert join_identifier.limits == broadcast_identifier.limits != {}
    result = join_identifier.identify(docs)
    assert result.columns == broadcast_identifier.identify(docs).columns
    assert_same_rows(result, broadcast_identifier.identify(docs))
    assert join_identifier.identify(
        make_df_with_conflicting_columns(spark, [])
    ).isEmpty()


def test_false_rejection_rate_holds_on_unseen_texts_and_unknown_languages_are_rejected(
    spark,
):
    train_df = make_df_with_conflicting_columns(
        spark, make_labeled_samples(range(3000), 20), SCHEMA
    )
    identifier = LanguageIdentifier.fit(train_df, order=3, false_rejection=0.1)
    known_predictions = identifier.verdicts(
        pa.array(text for text, _ in make_labeled_samples(range(5000, 6000), 20))
    )
    assert 0.01 < known_predictions["rejected"].mean() < 0.15
    unknown_predictions = identifier.verdicts(
        pa.array(make_random_text(seed, 20, "abghxy") for seed in range(100))
    )
    assert unknown_predictions["rejected"].all()


@pytest.mark.parametrize("documents", [300, 12_000])
def test_rejects_unknown_language_and_accepts_short_texts_at_any_training_size(
    spark, documents
):
    rows = [
        (text, "major")
        for text in make_synthetic_language_texts(1, range(documents), 40)
    ]
    rows += [
        (text, "minor") for text in make_synthetic_language_texts(2, range(60), 40)
    ]
    identifier = LanguageIdentifier.fit(
        make_df_with_conflicting_columns(spark, rows, SCHEMA)
    )

    def compute_rejection_rate(language_seed: int, num_words: int) -> float:
        texts = make_synthetic_language_texts(
            language_seed, range(20_000, 21_000), num_words
        )
        return identifier.verdicts(pa.array(texts))["rejected"].mean()

    assert compute_rejection_rate(3, 40) > 0.99
    for num_words in (1, 3, 40, 400):
        assert (
            max(
                compute_rejection_rate(1, num_words),
                compute_rejection_rate(2, num_words),
            )
            <= 0.002
        )


def test_rejects_sample_language_excluded_from_training(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").where(
        F.col("text").rlike(r"\p{L}")
    )
    result = LanguageIdentifier.fit(docs.where("lang != 'fr'")).identify(docs)
    rates = result.groupBy("lang").agg(
        F.avg(F.col("rejected").cast("int")).alias("rate")
    )
    rates = collect_as_dict(rates, "lang", "rate")
    assert rates.pop("fr") > 0.95
    assert max(rates.values()) < 0.02


def test_fits_rejection_threshold_from_two_texts_per_language(spark):
    identifier = LanguageIdentifier.fit(
        make_df_with_conflicting_columns(
            spark, make_labeled_samples(range(2), 200), SCHEMA
        )
    )
    assert set(identifier.limits) == set(ALPHABETS)


def test_edge_case_rows(spark):
    long_text = f"{make_random_text(1, 500, ALPHABETS['aa'])} {make_random_text(2, 80_000, ALPHABETS['bb'])}"
    rows = [
        *make_labeled_samples(range(20), 50),
        *((text, None) for text in [*EDGE_CASE_TEXTS, long_text, long_text]),
    ]
    docs = make_df_with_conflicting_columns(
        spark, [*rows, (None, "cc"), ("1 ́", "cc")], SCHEMA
    )
    result = LanguageIdentifier.fit(docs).identify(docs)
    assert result.where("score BETWEEN 0 AND 1").count() == docs.count()
    for text, lang, rejected in rows_of(result.select("text", "lang_pred", "rejected")):
        assert (
            lang in ALPHABETS
            if any(map(str.isalpha, text or ""))
            else lang == "und" and rejected
        )
    assert collect_as_dict(result, "text", "lang_pred")[long_text] == "bb"


def test_breaks_ties_by_language_code(spark):
    docs = make_df_with_conflicting_columns(
        spark, [("same words", "zz"), ("same words", "yy")], SCHEMA
    )
    result = LanguageIdentifier.fit(docs).identify(docs)
    assert_same_rows(result.select("lang_pred", "score"), [("yy", 0.5)] * 2)


def test_empty_training_set_predicts_undetermined_without_rejecting_text(spark):
    identifier = LanguageIdentifier.fit(
        make_df_with_conflicting_columns(spark, [], SCHEMA)
    )
    assert identifier.identify(
        make_df_with_conflicting_columns(spark, [], SCHEMA)
    ).isEmpty()
    result = identifier.identify(
        make_df_with_conflicting_columns(spark, [("some words", None)], SCHEMA)
    )
    assert rows_of(result.select("lang_pred", "score", "rejected")) == [
        ("und", 0.0, False)
    ]


def test_job_is_accurate_on_held_out_texts_without_label_leakage(
    spark, small_dir, tmp_path
):
    result = document_languages(spark, small_dir)
    true_labels = dict(stored(small_dir, "documents", "doc_id", "lang"))
    held_out = collect_as_dict(result.where("held_out"), "doc_id", "lang_pred")
    assert (
        np.mean([true_labels[doc_id] == lang for doc_id, lang in held_out.items()])
        > 0.97
    )

    masked_label = F.when(F.col("doc_id").isin(*held_out), "xx").otherwise(
        F.col("lang")
    )
    docs = read_table(spark, small_dir, "documents").withColumn("lang", masked_label)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(document_languages(spark, str(tmp_path)), result)
