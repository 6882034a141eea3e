"""Score texts for multiple toxicity categories with a classifier chain (Read et al., 2011).

Each category has a logistic model over a text's words and word stems, its length, and the
probabilities of the preceding categories. During training these probabilities are out-of-fold
predictions, so later models learn how reliable the earlier ones are on unseen text.

Word features are presence indicators with non-negative weights, so padding cannot dilute an insult.
Spark counts all words and stems and selects those most associated with each category. The models
are then fitted on that small matrix on the driver and applied to the corpus on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    counts_to_offsets,
    row_indices,
    run_offsets,
    sorted_distinct,
    concat_ranges,
)
from martwright.llm.logistic import Examples, LogisticModel, best_threshold
from martwright.llm.runtime import (
    annotate,
    scratch,
    chunk_text_batches,
    select_id_and_text,
    to_valid_utf8,
)
from martwright.llm.words import TokenisedTexts
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join

STEM_LENGTHS = range(3, 8)
# Suffix that distinguishes a whole-word feature from a prefix (stem) feature.
WORD_END = " "
# A stem gets separate weights for the first, second and third distinct word that starts with it.
MAX_FEATURE_REPEATS = 3


@dataclass(frozen=True)
class ClassifierChain:
    """An ordered chain of models, one per category, over a shared list of ``features``.

    Each category's threshold is the probability that maximised F1 on out-of-fold predictions.
    """

    categories: Sequence[str]
    features: pa.Array
    models: Sequence[LogisticModel]
    thresholds: Sequence[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        *,
        folds: int = 3,
        max_examples: int = 50_000,
        features_per_model: int = 500,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ClassifierChain:
        """Fit the chain on ``labels``, which has the id and a 0/1 or boolean column per category.

        At most ``max_examples`` labelled documents are sampled by id hash. Together with
        ``features_per_model``, this bounds the data that is broadcast or collected. Feature
        selection also excludes each model's held-out fold.

        A null label excludes the row from that category only. Rows without an id or a matching
        document are skipped. Duplicate ids resolve to the maximum label and text. A category with
        no examples always predicts probability 0. Other columns are ignored.
        """
        if folds < 2 or not categories:
            raise ValueError("a chain needs a category and two folds at least")
        texts = select_id_and_text(docs, id_column, text_column)
        with scratch(docs.sparkSession) as persist:
            sampled_labels = persist(
                _sample_labelled_docs(
                    texts, labels, id_column, categories, max_examples
                )
            )
            labelled_docs = texts.join(F.broadcast(sampled_labels), "doc_id").fillna(
                {"text": ""}
            )
            sample = persist(
                summarise(labelled_docs, ["doc_id", "labels"], text="max(text)")
                # Assign identical texts to the same fold to avoid leakage into the held-out fold.
                .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(folds)))
            )
            top_features = _select_top_features(
                sample, len(categories), folds, features_per_model
            )
            features = pc.unique(top_features["feature"]).sort()
            rows = (
                _with_features(sample, features)
                .drop("text")
                .toArrow()
                .sort_by("doc_id")
            )

        active_features = rows["present"].combine_chunks()
        examples = Examples(
            pc.list_parent_indices(active_features).to_numpy(),
            active_features.flatten().to_numpy(),
            rows["length"].to_numpy()[:, None],
        )
        label_matrix = (
            pc.list_flatten(rows["labels"]).to_numpy().reshape(-1, len(categories))
        )
        fold_ids = rows["fold"].to_numpy()
        models = []
        thresholds = []

        def fit_model(category: int, held_out: int) -> LogisticModel:
            model_features = top_features.filter(
                pc.field("model") == category * (folds + 1) + held_out
            )
            feature_mask = np.repeat(
                np.asarray(pc.is_in(features, model_features["feature"])),
                MAX_FEATURE_REPEATS,
            )
            train_mask = (label_matrix[:, category] >= 0) & (fold_ids != held_out)
            train_examples = examples.where(train_mask, feature_mask)
            return LogisticModel.fit(
                train_examples, label_matrix[train_mask, category], len(feature_mask)
            )

        for category, targets in enumerate(label_matrix.T):
            models.append(fit_model(category, held_out=folds))
            fold_probs = np.array(
                [fit_model(category, n).probabilities(examples) for n in range(folds)]
            )
            oof_probs = fold_probs[fold_ids, np.arange(len(fold_ids))]
            thresholds.append(
                best_threshold(oof_probs[targets >= 0], targets[targets >= 0])
            )
            examples = examples.with_number(oof_probs)
        return cls(list(categories), features, models, thresholds)

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a probability ``p_<category>`` and a predicted label ``is_<category>`` per category.

        Null texts are treated as empty and scored with no word features. Long texts are not
        truncated. Rows are scored independently, so equal texts get equal scores and empty input
        stays empty. Existing columns are preserved unless an output column has the same name.
        """
        schema = pa.schema({f"p_{name}": pa.float64() for name in self.categories})

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            examples = _build_examples(texts, self.features)
            scores = {}
            for name, model in zip(schema.names, self.models):
                scores[name] = model.probabilities(examples)
                examples = examples.with_number(scores[name])
            return scores

        thresholds = zip(self.categories, self.thresholds)
        predictions = {
            f"is_{name}": F.col(f"p_{name}") > threshold
            for name, threshold in thresholds
        }
        return annotate(
            docs, to_valid_utf8(text_column), schema, score_batch
        ).withColumns(predictions)


def _sample_labelled_docs(
    texts: DataFrame,
    labels: DataFrame,
    id_column: str,
    categories: Sequence[str],
    limit: int,
) -> DataFrame:
    """Sample up to ``limit`` document ids with their ``labels``, each 1, 0 or -1 (unknown)."""
    flags = [F.max(F.col(name).cast("double") > 0).cast("int") for name in categories]
    doc_labels = labels.groupBy(F.col(id_column).cast("long").alias("doc_id")).agg(
        F.array(*(F.coalesce(flag, F.lit(-1)) for flag in flags)).alias("labels")
    )
    doc_labels = lookup_join(
        doc_labels.where("array_max(labels) >= 0"),
        texts.select("doc_id"),
        "doc_id",
        "semi",
    )
    # Pre-filter to about twice the limit before the remaining rows are shuffled to a single task.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    return (
        doc_labels.where(hash_bucket < 2 * limit)
        .orderBy(hash_bucket, "doc_id")
        .limit(limit)
    )


def _extract_stems(words: TokenisedTexts) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary's whole-word and prefix features, and each feature's word index."""
    vocabulary = words.spellings
    lengths = pc.utf8_length(words.spellings).to_numpy()
    end_marker, separator = (
        pa.scalar(text, vocabulary.type) for text in (WORD_END, "")
    )
    features = [pc.binary_join_element_wise(vocabulary, end_marker, separator)]
    word_ids = [np.arange(len(vocabulary))]
    for length in STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= length))
        features.append(
            pc.utf8_slice_codeunits(vocabulary.take(word_ids[-1]), 0, length)
        )
    return pa.concat_arrays(features), np.concatenate(word_ids)


def _feature_presence(
    words: TokenisedTexts,
    feature_ids: np.ndarray,
    word_ids: np.ndarray,
    max_repeats: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, feature) pairs, given that ``word_ids[i]`` has ``feature_ids[i]``.

    Feature ``n`` maps to ``n * max_repeats + k`` for a text's k-th distinct word with it (0-based).
    """
    counts = np.bincount(word_ids, minlength=len(words.spellings))
    matched_words = words.where(counts[words.codes] > 0)
    text_word_pairs = sorted_distinct(
        row_indices(matched_words.offsets).astype(np.int64) << 32 | matched_words.codes
    )
    codes = text_word_pairs & 0xFFFFFFFF
    feature_ids = feature_ids[np.argsort(word_ids, kind="stable")]
    word_features = feature_ids[
        concat_ranges(counts_to_offsets(counts)[codes], counts[codes])
    ]
    pairs = np.sort(np.repeat(text_word_pairs - codes, counts[codes]) | word_features)
    group_offsets = run_offsets(pairs)
    occurrence = np.arange(len(pairs)) - group_offsets[row_indices(group_offsets)]
    pairs = pairs[occurrence < max_repeats]
    occurrence = occurrence[occurrence < max_repeats]
    return pairs >> 32, (pairs & 0xFFFFFFFF) * max_repeats + occurrence


def _build_examples(texts: pa.Array, features: pa.Array) -> Examples:
    words = TokenisedTexts.terms(texts, keep_symbols=True)
    stems, word_ids = _extract_stems(words)
    feature_ids = pc.index_in(stems, features).fill_null(-1).to_numpy()
    presence = _feature_presence(
        words,
        feature_ids[feature_ids >= 0],
        word_ids[feature_ids >= 0],
        MAX_FEATURE_REPEATS,
    )
    return Examples(*presence, np.log1p(np.diff(words.offsets))[:, None])


def _with_features(sample: DataFrame, features: pa.Array) -> DataFrame:
    def extract_features(texts: pa.Array) -> dict:
        examples = _build_examples(texts, features)
        offsets = np.searchsorted(examples.rows, np.arange(len(texts) + 1))
        active_features = pa.ListArray.from_arrays(
            offsets, examples.features.astype(np.int32)
        )
        return {"present": active_features, "length": examples.numbers[:, 0]}

    schema = pa.schema({"present": pa.list_(pa.int32()), "length": pa.float64()})
    return annotate(sample, to_valid_utf8("text"), schema, extract_features)


def _select_top_features(
    sample: DataFrame, num_categories: int, folds: int, limit: int
) -> pa.Table:
    """Select each ``model``'s top features by chi-squared, keeping only positive associations.

    Model ``category * (folds + 1) + n`` holds out fold ``n``, or uses all folds if ``n == folds``.
    """
    # A text's label for each model is 1 or 0, or -1 if it is not in that model's training set.
    model_labels = F.flatten(
        F.transform(
            "labels",
            lambda label: F.array(
                *(
                    F.when(F.col("fold") != n, label).otherwise(-1)
                    for n in range(folds + 1)
                )
            ),
        )
    )
    sample = sample.select(
        to_valid_utf8("text").alias("text"), model_labels.alias("roles")
    )
    cells = [
        (model, label)
        for model in range(num_categories * (folds + 1))
        for label in (1, 0)
    ]
    count_cols = [f"n_{model}_{label}" for model, label in cells]
    class_sizes = sample.agg(
        *(F.count_if(F.col("roles")[m] == label) for m, label in cells)
    ).first()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            words = TokenisedTexts.terms(batch["text"], keep_symbols=True)
            stems, word_ids = _extract_stems(words)
            encoded = stems.dictionary_encode()
            rows, feature_ids = _feature_presence(
                words, encoded.indices.to_numpy(), word_ids
            )
            labels = batch["roles"].flatten().to_numpy().reshape(len(words), -1).T
            num_features = len(encoded.dictionary)
            counts = (
                np.bincount(feature_ids[(labels[m] == label)[rows]], None, num_features)
                for m, label in cells
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["feature", *count_cols]
            )

    def compute_chi_squared(model: int) -> Column:
        (pos_count, neg_count), (pos_total, neg_total) = (
            x[2 * model : 2 * model + 2] for x in (count_cols, class_sizes)
        )
        pos_count = F.sum(pos_count).cast("double")
        neg_count = F.sum(neg_count).cast("double")
        association = pos_count * neg_total - neg_count * pos_total
        doc_freq = pos_count + neg_count
        return F.when(
            association > 0,
            association * association / (doc_freq * (pos_total + neg_total - doc_freq)),
        )

    counts = sample.mapInArrow(
        count_features,
        ", ".join(["feature string", *(f"{n} long" for n in count_cols)]),
    )
    scores = F.array(*map(compute_chi_squared, range(len(cells) // 2))).alias(
        "strengths"
    )
    scored_df = counts.groupBy("feature").agg(scores)
    scored_df = scored_df.select(
        "feature", F.posexplode("strengths").alias("model", "strength")
    ).dropna()
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("strength"), "feature")
    )
    return scored_df.withColumn("place", rank).where(F.col("place") <= limit).toArrow()
