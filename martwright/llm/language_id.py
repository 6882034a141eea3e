"""Language identification by lowest cross-entropy under per-language character n-gram models."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.kneser_ney import (
    CharacterModel,
    Ngrams,
    discounted_ngrams,
    compute_surprisals,
)
from martwright.llm.rejection import RejectionThreshold, fit_rejection_thresholds
from martwright.llm.runtime import (
    annotate,
    prepare_workers,
    scratch,
    chunk_text_batches,
    to_valid_utf8,
)
from martwright.llm.stored_models import StoredModels
from martwright.operators.ranks import with_global_index

UNDETERMINED = "und"
# One in this many training texts is held out to calibrate the rejection thresholds.
CALIBRATION_FOLDS = 10
# Maximum number of n-grams to broadcast, across all languages.
BROADCAST_NGRAMS = 2_000_000

# Matches the first three words of a text, or a bounded prefix in scripts without spaces.
_OPENING_WORDS_PATTERN = (
    r"\p{L}[\p{L}\p{M}]{0,30}+(?:[^\p{L}\p{M}]++[\p{L}\p{M}]{1,30}+){0,2}"
)
_MAX_BUFFERED_COUNTS = 200_000
_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "calibrates": pa.bool_(),
        "gram": pa.string(),
        "n": pa.int64(),
    }
)
_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_PREDICTION_WITH_LENGTH_SCHEMA = _PREDICTION_SCHEMA.append(
    pa.field("length", pa.float64())
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with a Kneser-Ney model and a cross-entropy rejection threshold per language."""

    order: int
    models: Mapping[str, CharacterModel] | StoredModels
    limits: Mapping[str, RejectionThreshold] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        order: int = 5,
        false_rejection: float = 0.001,
        broadcast_ngrams: int = BROADCAST_NGRAMS,
        max_ngrams: int | None = None,
        text_column: str = "text",
        lang_column: str = "lang",
    ) -> LanguageIdentifier:
        """Train on all rows with a language label and at least one letter, including duplicates.

        Rejection thresholds are calibrated on a held-out tenth of the distinct texts. They are
        looser for short texts and target a false rejection rate of ``false_rejection`` on unseen
        texts in a known language. Two distinct texts are enough to calibrate a language.

        The final models are trained on all texts and keep every n-gram by default. Above
        ``broadcast_ngrams`` n-grams, they stay in shared storage and are joined to the texts
        instead of being broadcast, with identical results.

        For faster scoring, set ``max_ngrams`` to keep only that many n-grams, ranked by frequency
        within their language. The probability mass of pruned n-grams goes to lower-order n-grams.
        """
        prepare_workers(docs.sparkSession)
        examples = docs.select(
            to_valid_utf8(lang_column).alias("lang"),
            to_valid_utf8(text_column).alias("text"),
        ).dropna()
        examples = _assign_calibration_split(
            examples.where(F.col("text").rlike(r"\p{L}"))
        )
        counts = examples.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            from_arrow_schema(_COUNTS_SCHEMA),
        )
        is_final = F.expr("explode(if(calibrates, array(true), array(true, false)))")
        with scratch(docs.sparkSession) as store:
            counts = store(
                counts.groupBy("lang", "calibrates", "gram").agg(F.sum("n").alias("n"))
            )
            counts = counts.withColumn("final", is_final)
            ngrams = store(discounted_ngrams(counts, ["final", "lang"], order))
            calibration_models, final_models = (
                _build_models(
                    _prune_ngrams(ngrams.where(predicate), max_ngrams),
                    order,
                    broadcast_ngrams,
                )
                for predicate in ("NOT final", "final")
            )
        held_out = examples.where("calibrates").withColumn(
            "is_opening", F.explode(F.lit([False, True]))
        )
        prefix = F.regexp_extract("text", _OPENING_WORDS_PATTERN, 0)
        text = F.when(F.col("is_opening"), prefix).otherwise(F.col("text"))
        scored = (
            cls(order, calibration_models)
            ._judge(held_out, text, _PREDICTION_WITH_LENGTH_SCHEMA)
            .where("lang = lang_pred")
        )
        deduplicated = scored.dropDuplicates(["lang", "digest", "is_opening"])
        return cls(
            order, final_models, fit_rejection_thresholds(deduplicated, false_rejection)
        )

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` (bits per character) and ``rejected``.

        ``score`` is the posterior probability of the predicted language, with log-likelihoods
        divided by the square root of the text length. ``rejected`` is true if the cross-entropy
        exceeds that language's rejection threshold.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If no
        languages were trained, all other texts are also ``und`` but are not rejected. Long texts
        are not truncated, and ties go to the first language in sort order. Rows are scored
        independently; empty input gives empty output. Input columns are preserved unless they
        share a name with one of the four output columns.
        """
        return self._judge(docs, to_valid_utf8(text_column), _PREDICTION_SCHEMA)

    def _judge(self, docs: DataFrame, text: Column, schema: pa.Schema) -> DataFrame:
        if isinstance(self.models, StoredModels):
            languages = self.models.languages
            thresholds = self.limits
            temp_column = f"_{uuid.uuid4().hex}"

            def predict_batch(totals: pa.Array) -> dict[str, np.ndarray]:
                lengths, *total_bits = (
                    totals.flatten().to_numpy().reshape(len(totals), -1).T
                )
                return _predict_languages(languages, thresholds, lengths, total_bits)

            scored = self.models.with_totals(docs, text, temp_column)
            return annotate(scored, F.col(temp_column), schema, predict_batch).drop(
                temp_column
            )
        broadcast_identifier = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs, text, schema, lambda texts: broadcast_identifier.value.verdicts(texts)
        )

    def verdicts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the :meth:`identify` columns and ``length`` for a batch using in-memory models."""
        ngrams = Ngrams(texts, self.order)
        languages = sorted(self.models)
        models = [self.models[lang] for lang in languages]
        total_bits = [
            ngrams.totals(bits) for bits in compute_surprisals(models, ngrams.distinct)
        ]
        return _predict_languages(languages, self.limits, ngrams.lengths(), total_bits)


def _predict_languages(
    languages: Sequence[str],
    thresholds: Mapping[str, RejectionThreshold],
    lengths: np.ndarray,
    total_bits: list[np.ndarray],
) -> dict[str, np.ndarray]:
    """Predict each text's language from its n-gram count and total surprisal per language."""
    is_blank = lengths == 0
    entropies = np.array(total_bits or [np.zeros(len(lengths))]) / np.maximum(
        lengths, 1
    )
    best_idx = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    posterior = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(axis=0)
    labels = [*languages, UNDETERMINED]
    cutoffs = np.array(
        [thresholds.get(lang, RejectionThreshold()).bits(lengths) for lang in labels]
    )
    is_unknown = is_blank | (not languages)
    return {
        "lang_pred": pa.array(labels).take(
            np.where(is_unknown, len(languages), best_idx)
        ),
        "score": np.where(is_unknown, 0.0, posterior),
        "cross_entropy": pa.array(min_entropy, mask=is_unknown),
        "rejected": is_blank
        | (min_entropy > cutoffs[best_idx, np.arange(len(best_idx))]),
        "length": lengths,
    }


def _assign_calibration_split(examples: DataFrame) -> DataFrame:
    """Add a text hash (``digest``) and a calibration split flag (``calibrates``).

    Any language with at least two distinct texts appears in both splits.
    """
    # Split by hash so duplicates stay together; leakage would make the thresholds too strict.
    examples = examples.withColumn("digest", F.xxhash64("text"))
    bounds = examples.groupBy("lang").agg(
        F.min("digest").alias("low"), F.max("digest").alias("high")
    )
    bounds = examples.sparkSession.createDataFrame(bounds.toArrow(), bounds.schema)
    calibration_expr = (
        f"digest < high AND (digest = low OR digest % {CALIBRATION_FOLDS} = 0)"
    )
    return examples.join(F.broadcast(bounds), "lang").selectExpr(
        "lang", "text", "digest", f"{calibration_expr} AS calibrates"
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a partition, flushing whenever the buffer fills up."""
    buffer = _COUNTS_SCHEMA.empty_table()
    for batch in batches:
        for chunk in chunk_text_batches(_split_by_model(batch)):
            ngrams, counts = Ngrams(chunk["text"], order).counted()
            keys = (
                pa.repeat(chunk[name][0], len(ngrams))
                for name in ("lang", "calibrates")
            )
            buffer = pa.concat_tables(
                [buffer, pa.table([*keys, ngrams, counts], schema=_COUNTS_SCHEMA)]
            )
        sums = buffer.group_by(_COUNTS_SCHEMA.names[:-1], use_threads=False).aggregate(
            [("n", "sum")]
        )
        buffer = sums.rename_columns({"n_sum": "n"}).select(_COUNTS_SCHEMA.names)
        if len(buffer) > _MAX_BUFFERED_COUNTS:
            yield from buffer.to_batches()
            buffer = _COUNTS_SCHEMA.empty_table()
    yield from buffer.to_batches()


def _split_by_model(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    groups = (
        pa.table(batch)
        .group_by(["lang", "calibrates"], use_threads=False)
        .aggregate([])
    )
    for lang, is_calibration in zip(groups["lang"], groups["calibrates"]):
        in_split = pc.equal(batch["calibrates"], is_calibration)
        yield batch.filter(pc.and_(pc.equal(batch["lang"], lang), in_split))


def _prune_ngrams(ngrams: DataFrame, max_ngrams: int | None) -> DataFrame:
    if max_ngrams is None:
        return ngrams
    ranked = with_global_index(
        ngrams, F.desc("frequency"), F.length("gram"), "gram", "lang"
    )
    return ranked.where(F.col("position") < max_ngrams)


def _build_models(
    ngrams: DataFrame, order: int, broadcast_ngrams: int
) -> dict[str, CharacterModel] | StoredModels:
    if ngrams.count() > broadcast_ngrams:
        return StoredModels.of(ngrams, order, broadcast_ngrams)
    table = ngrams.select("lang", "gram", "share").toArrow()
    languages = pc.unique(table["lang"]).to_pylist()
    return {
        lang: CharacterModel.of(table.filter(pc.field("lang") == lang))
        for lang in languages
    }
