"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is normalised to lower-case alphabetic words. Each letter, and the space that ends a word, is
predicted from the preceding letters in the word. An n-gram is a string of ``order`` characters,
left-padded with spaces. N-grams are counted in Spark; a model is four arrays sorted by n-gram hash.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    combine_hashes,
    counts_to_offsets,
    row_indices,
    concat_ranges,
)
from martwright.llm.words import TokenisedTexts
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join

# Number of characters in the uniform distribution that the lowest order backs off to.
ALPHABET_SIZE = 1 << 12
_SPACE = ord(" ")
# Keeps every context's backoff weight positive despite floating-point rounding.
_MIN_BACKOFF_WEIGHT = float(np.finfo(float).eps)


class Ngrams:
    """The n-grams of a batch of texts. Each distinct word and n-gram is processed only once."""

    def __init__(self, texts: pa.Array, order: int):
        self._words = words = TokenisedTexts.split(texts)
        vocabulary = pa.LargeListArray.from_arrays(
            [0, len(words.spellings)], words.spellings
        )
        joined = (
            pc.binary_join(vocabulary, pa.scalar(" ", words.spellings.type))[0].as_py()
            + " "
        )
        codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        symbols = _normalise_letters(codepoints)
        is_space = symbols == _SPACE
        is_target = ~(is_space & np.roll(is_space, 1))
        self._spelling = (np.cumsum(codepoints == _SPACE) - (codepoints == _SPACE))[
            is_target
        ]

        columns = [symbols[is_target]]
        in_word = np.ones(len(columns[0]), bool)
        for lag in range(1, order):
            lagged = np.roll(columns[0], lag)
            in_word &= lagged != _SPACE
            columns.append(np.where(in_word, lagged, _SPACE))
        ngrams = np.stack(columns[::-1]).T
        encoded = pa.array(gram_hashes(ngrams)).dictionary_encode()
        self._gram = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[self._gram] = np.arange(len(ngrams))
        self.distinct = np.ascontiguousarray(ngrams[distinct_indices])

    def counted(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct n-grams as strings, and their counts across all texts."""
        word_counts = np.bincount(
            self._words.codes, minlength=len(self._words.spellings)
        )
        counts = np.bincount(
            self._gram, word_counts[self._spelling], len(self.distinct)
        )
        return _grams_to_strings(self.distinct), counts.astype(np.int64)

    def occurrences(self, mask: np.ndarray) -> pa.Array:
        """List each text's occurrences of the n-grams that ``mask`` selects from :attr:`distinct`."""
        words, is_selected = self._words, mask[self._gram]
        ngrams_per_word = np.bincount(
            self._spelling[is_selected], minlength=len(words.spellings)
        )
        counts = ngrams_per_word[words.codes]
        ngram_ids = self._gram[is_selected][
            concat_ranges(counts_to_offsets(ngrams_per_word)[words.codes], counts)
        ]
        strings = _grams_to_strings(self.distinct[mask]).take(
            counts_to_offsets(mask)[ngram_ids]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts)[words.offsets], strings
        )

    def lengths(self) -> np.ndarray:
        """Return the number of n-grams in each text."""
        return self.totals(np.ones(len(self.distinct)))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which are aligned with :attr:`distinct`, over each text's n-grams."""
        words = self._words
        word_totals = np.bincount(
            self._spelling, values[self._gram], len(words.spellings)
        )
        return np.bincount(
            row_indices(words.offsets), word_totals[words.codes], len(words)
        )


def _normalise_letters(codepoints: np.ndarray) -> np.ndarray:
    """Convert letters to lower case, keep their combining marks, and replace the rest with spaces."""
    distinct = np.flatnonzero(np.bincount(codepoints))
    char_map = np.full(distinct[-1] + 1, _SPACE, np.uint32)
    is_mark = np.zeros(distinct[-1] + 1, bool)
    for codepoint in distinct.tolist():
        category = unicodedata.category(chr(codepoint))[0]
        if category in "LM":
            char_map[codepoint], is_mark[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "M",
            )
    symbols = char_map[codepoints]
    if is_mark.any():
        base_indices = np.maximum.accumulate(
            np.where(is_mark[codepoints], -1, np.arange(len(codepoints)))
        )
        symbols[symbols[base_indices] == _SPACE] = _SPACE
    return symbols


def _grams_to_strings(ngrams: np.ndarray) -> pa.Array:
    return pa.array(ngrams.view(f"U{ngrams.shape[1]}").ravel().tolist(), pa.string())


def code_points(ngrams: pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert each string of ``length`` characters to a row of code points."""
    encoded = "".join(ngrams.to_pylist()).encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32).reshape(-1, length)


def gram_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Rows of different lengths hash differently."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = combine_hashes(hashes, column)
    return hashes


def discounted_ngrams(
    counts: DataFrame, group_keys: Sequence[str], order: int
) -> DataFrame:
    """Compute the parameters of one model per group from the count ``n`` of each ``gram``.

    Returns the n-grams of all lengths with their relative ``frequency`` and their ``share``: the
    discounted count divided by the context total. Lower orders discount the continuation count,
    which is the number of distinct characters that precede the n-gram.
    """
    suffixes = counts.withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(order))))
    suffix_counts = summarise(
        suffixes, [*group_keys, F.expr("substr(gram, cut) AS gram")], n="sum(n)"
    )
    highest_order = suffix_counts.where(F.length("gram") == order).withColumn(
        "uses", F.col("n")
    )
    suffix = F.expr("substr(gram, 2) AS gram")
    lower_orders = summarise(
        suffix_counts.where("length(gram) > 1"),
        [*group_keys, suffix],
        n="sum(n)",
        uses="count(*)",
    )
    ngrams = highest_order.unionByName(lower_orders).selectExpr(
        "*", "length(gram) AS length", "left(gram, length(gram) - 1) AS context"
    )
    totals = summarise(ngrams, [*group_keys, "context"], total="sum(uses)")
    # Ney's discount from n-grams with counts 1 and 2; adding one of each keeps it within (0, 1).
    discounts = summarise(
        ngrams,
        [*group_keys, "length"],
        discount="(count_if(uses = 1) + 1) / (count_if(uses = 1) + 2 * count_if(uses = 2) + 3)",
        events="sum(n)",
    )
    ngrams = lookup_join(
        lookup_join(ngrams, totals, [*group_keys, "context"]),
        discounts,
        [*group_keys, "length"],
    )
    share_expr = "(uses - discount) / total AS share"
    return ngrams.selectExpr(*group_keys, "gram", "n / events AS frequency", share_expr)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``spares``).

    P(char | context) = discounted probability + backoff weight * P(char | shorter context).
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    spares: np.ndarray

    @classmethod
    def of(cls, model_params: pa.Table) -> CharacterModel:
        """Build a model from :func:`discounted_ngrams` rows. Pruned rows' mass goes to backoff."""
        ngrams, contexts, discounted_probs = [], [], []
        lengths = pc.utf8_length(model_params["gram"])
        for length in sorted(pc.unique(lengths).to_pylist()):
            rows = model_params.filter(pc.equal(lengths, length)).sort_by("gram")
            codepoints = code_points(rows["gram"], length)
            ngrams.append(gram_hashes(codepoints))
            contexts.append(gram_hashes(codepoints[:, :-1]))
            discounted_probs.append(rows["share"].to_numpy())
        ngrams = np.concatenate(ngrams)
        discounted_probs = np.concatenate(discounted_probs)
        contexts, context_indices = np.unique(
            np.concatenate(contexts), return_inverse=True
        )
        order = np.argsort(ngrams)
        backoff_weights = np.maximum(
            1 - np.bincount(context_indices, discounted_probs), _MIN_BACKOFF_WEIGHT
        )
        return cls(ngrams[order], discounted_probs[order], contexts, backoff_weights)


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return each model's surprisal, in bits, for each n-gram's last character given its context."""
    probabilities = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for start in reversed(range(ngrams.shape[1])):
        # Deduplicate and sort the keys to reduce lookups and access the model arrays in order.
        contexts, context_indices = np.unique(
            gram_hashes(ngrams[:, start:-1]), return_inverse=True
        )
        suffixes, suffix_indices = np.unique(
            gram_hashes(ngrams[:, start:]), return_inverse=True
        )
        for model, probability in zip(models, probabilities):
            probability *= _lookup_sorted(model.contexts, model.spares, contexts, 1.0)[
                context_indices
            ]
            probability += _lookup_sorted(model.grams, model.shares, suffixes, 0.0)[
                suffix_indices
            ]
    return -np.log2(probabilities)


def compute_surprisals_by_join(
    ngrams: DataFrame, model_params: DataFrame, languages: Sequence[str], order: int
) -> DataFrame:
    """Return each distinct ``gram`` with its surprisal (``bits``) in all ``languages``.

    This is the join-based equivalent of :func:`compute_surprisals`. Each order is computed on
    distinct suffixes, which limits skew: no join key has more rows than there are characters.
    """
    context = F.expr("left(gram, length(gram) - 1) AS context")
    backoff_expr = f"greatest(1 - sum(share), {_MIN_BACKOFF_WEIGHT})"

    def to_language_map(df: DataFrame, key: str, value: str) -> DataFrame:
        entries = F.collect_list(F.struct("lang", value))
        return df.groupBy(key).agg(F.map_from_entries(entries).alias(value))

    def interpolate(lang: Column, lower_order_prob: Column) -> Column:
        discounted_prob, backoff = (
            F.try_element_at(name, lang) for name in ("share", "spare")
        )
        return (
            F.coalesce(discounted_prob, F.lit(0.0))
            + F.coalesce(backoff, F.lit(1.0)) * lower_order_prob
        )

    def get_suffixes(length: int) -> DataFrame:
        return ngrams.selectExpr(f"right(gram, {length}) AS gram").distinct()

    probabilities = get_suffixes(0).withColumn(
        "chances", F.lit([1 / ALPHABET_SIZE] * len(languages))
    )
    for length in range(1, order + 1):
        order_params = model_params.where(F.length("gram") == length)
        backoffs = to_language_map(
            summarise(order_params, ["lang", context], spare=backoff_expr),
            "context",
            "spare",
        )
        df = get_suffixes(length).select(
            "gram", context, F.expr("substr(gram, 2) AS shorter")
        )
        df = lookup_join(
            df, probabilities.withColumnRenamed("gram", "shorter"), "shorter"
        )
        df = lookup_join(
            lookup_join(df, backoffs, "context"),
            to_language_map(order_params, "gram", "share"),
            "gram",
        )
        interpolated_probs = F.zip_with(F.lit(list(languages)), "chances", interpolate)
        probabilities = df.select("gram", interpolated_probs.alias("chances"))
    return probabilities.selectExpr(
        "gram", "transform(chances, chance -> -log2(chance)) AS bits"
    )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
