"""Find training documents that leak test items, using BM25 retrieval and word n-gram overlap.

The items are indexed and every passage of the corpus is a query, so the corpus is scanned without a
shuffle. Passages overlap by ``CHUNK_WORDS``, and questions and answers are indexed separately in
chunks of at most that length, so a copied chunk is always fully contained in some passage.
Scores are normalised by each chunk's score against itself, making them comparable across lengths.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.arrays import (
    interval_mask,
    counts_to_offsets,
    row_indices,
    run_offsets,
    mix64,
    sorted_distinct,
    concat_ranges,
    window_hashes,
)
from martwright.llm.block_max_wand import BlockMaxIndex
from martwright.llm.runtime import (
    annotate,
    scratch,
    chunk_text_batches,
    select_id_and_text,
    to_valid_utf8,
)
from martwright.llm.words import TokenisedTexts
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name

CHUNK_WORDS = 64
# Standard BM25 parameters: term frequency saturation and length normalisation strength.
K1, B = 1.2, 0.75
SCORE_SCALE = 1 << 20
# Approximate maximum number of item words per broadcast index.
INDEX_WORDS = 2_000_000

_TERMS_SCHEMA = pa.schema({"terms": pa.list_(pa.string())})
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


def split_items(items: DataFrame, text_column: str = "text") -> DataFrame:
    """Split each item's text into new ``question`` and ``answer`` columns.

    The answer follows the last question mark or "Answer:". Without either, the item is treated as
    a text completion task, and the answer begins at the first space in its last quarter.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    delimiter_end = F.length(F.regexp_extract(text, r"(?is)^.*(?:\?|\banswer\s*:)", 0))
    tail_start = (F.length(text) * 0.75).cast("int")
    fallback_pos = tail_start + F.length(
        F.regexp_extract(F.substr(text, tail_start + 1), r"^\S*", 0)
    )
    split_pos = F.when(delimiter_end > 0, delimiter_end).otherwise(fallback_pos)
    return items.withColumns(
        {"question": F.left(text, split_pos), "answer": F.substr(text, split_pos + 1)}
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    min_score: float = 0.4,
    min_overlap: float = 0.5,
    run_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Match ``docs`` against ``items`` with ``item_id``, ``question`` and ``answer`` columns.

    Every item for which some passage reaches ``min_score`` is verified against the whole document.
    The threshold is lowered for a chunk in which a span covering ``min_overlap`` of the words would
    score below it, so retrieval never misses a leak that was copied as one contiguous span.

    An item word overlaps if it is part of an n-gram of ``run_words`` words that also occurs in the
    document, ignoring case and punctuation. The pair is a leak if ``min_overlap`` of the question,
    or of the whole item, overlaps. Returns ``doc_id``, ``item_id``, the best ``score``,
    ``question_overlap`` and ``answer_overlap``. The overlap is null for a part without words.

    Items exceeding ``index_words`` in total are sharded across several indexes, each requiring a
    corpus scan. Term statistics are computed over all items, so sharding does not affect the result.

    Null texts, questions and answers are treated as empty. Items with fewer than ``run_words`` words
    are too common to count as leaks. Long texts and items are not truncated. Items are deduplicated,
    but each document row is reported separately, and null ids are preserved. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    if min_score <= 0 or min_overlap <= 0:
        raise ValueError("thresholds must be above 0, or every pair would match")
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "text", to_valid_utf8("text")
    )

    def scan_corpus(index: _ItemIndex) -> DataFrame:
        broadcast_index = spark.sparkContext.broadcast(index)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunk_text_batches(batches):
                leaks = broadcast_index.value.leaks(batch, min_score, min_overlap)
                yield pa.RecordBatch.from_pylist(list(leaks), _LEAKS_SCHEMA)

        return texts.mapInArrow(search_batches, from_arrow_schema(_LEAKS_SCHEMA))

    with scratch(spark) as materialise:
        tokenised_items = materialise(
            _tokenise_items(items).where(F.size("terms") >= run_words)
        )
        chunks = _chunk_items(tokenised_items, run_words)
        num_words, num_chunks = chunks.agg(F.sum(F.size("terms")), F.count("*")).first()
        if not num_words:
            return spark.createDataFrame([], from_arrow_schema(_LEAKS_SCHEMA))
        postings = materialise(
            _build_postings(
                _bm25_weights(chunks, num_words, num_chunks), min_score, min_overlap
            )
        )
        num_shards = math.ceil(num_words / index_words)
        shard_id = F.pmod(F.xxhash64("item"), F.lit(num_shards))
        shards = (
            (
                tokenised_items.where(shard_id == n).toArrow(),
                postings.where(shard_id == n).toArrow(),
            )
            for n in range(num_shards)
        )
        return union_by_name(
            scan_corpus(_ItemIndex(*shard, run_words))
            for shard in shards
            if len(shard[0])
        )


def _tokenise_items(items: DataFrame) -> DataFrame:
    """Return distinct items with a unique ``item`` key, ``terms`` and question length (``asked``)."""
    df = items.selectExpr(
        "bigint(item_id)", "string(question)", "string(answer)"
    ).distinct()
    for column in ("question", "answer"):
        df = annotate(
            df,
            to_valid_utf8(column),
            _TERMS_SCHEMA,
            lambda texts: {"terms": TokenisedTexts.terms(texts).as_lists()},
        ).withColumn(column, F.col("terms"))
    return df.selectExpr(
        "monotonically_increasing_id() AS item",
        "item_id",
        "size(question) AS asked",
        "concat(question, answer) AS terms",
    )


def _chunk_items(tokenised_items: DataFrame, run_words: int) -> DataFrame:
    """Split questions and answers separately into chunks of ``terms``, numbered by ``piece``.

    A part shorter than ``run_words`` can only match as part of an n-gram with adjacent words, so it
    is padded with them. Otherwise an answer such as "yes" would match a passage on its own.
    """
    parts = tokenised_items.selectExpr(
        "item",
        f"""posexplode(array(
            if(asked > 0, slice(terms, 1, greatest(asked, {run_words})), NULL),
            if(asked < size(terms),
                slice(terms, -greatest(size(terms) - asked, {run_words}), size(terms)), NULL)
        )) AS (part, terms)""",
    ).where("terms IS NOT NULL")
    chunks = parts.withColumn("cuts", F.ceil(F.size("terms") / CHUNK_WORDS))
    chunks = chunks.withColumn("cut", F.expr("explode(sequence(0, cuts - 1))"))
    start, end = (
        f"int({index_expr} * size(terms) DIV cuts)"
        for index_expr in ("cut", "(cut + 1)")
    )
    return chunks.selectExpr(
        "item",
        "2 * cut + part AS piece",
        f"slice(terms, {start} + 1, {end} - {start}) AS terms",
    )


def _bm25_weights(chunks: DataFrame, num_words: int, num_chunks: int) -> DataFrame:
    """Return each chunk's terms with their positions and their ``share`` of its BM25 self-score."""
    chunk_window = Window.partitionBy("item", "piece")
    occurrences = chunks.select(
        "item", "piece", F.posexplode("terms").alias("place", "term")
    )
    counts = summarise(
        occurrences,
        ["item", "piece", "term"],
        tf="count(*)",
        places="collect_list(place)",
    )
    counts = lookup_join(
        counts, summarise(counts, ["term"], df="count(*)"), "term", "inner"
    )
    idf = F.log1p((num_chunks - F.col("df") + 0.5) / (F.col("df") + 0.5))
    relative_length = F.sum("tf").over(chunk_window) * num_chunks / num_words
    saturated_tf = (
        F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * relative_length))
    )
    return (
        counts.withColumn("weight", idf * saturated_tf)
        .withColumn("own_score", F.sum("weight").over(chunk_window))
        .withColumn("share", F.col("weight") / F.col("own_score"))
    )


def _build_postings(
    weights: DataFrame, min_score: float, min_overlap: float
) -> DataFrame:
    """Build postings whose impacts sum to ``SCORE_SCALE`` times the chunk's ``boost``.

    The boost ensures every span covering ``min_overlap`` of a chunk's words reaches ``min_score``.
    """
    occurrences = weights.selectExpr(
        "item", "piece", "explode(places) AS place", "share / tf AS share"
    )
    ordered_shares = summarise(
        occurrences,
        ["item", "piece"],
        shares="sort_array(collect_list(struct(place, share))).share",
    )
    # Floating-point error must not make the span one word longer than min_overlap requires.
    width = F.ceil(F.size("shares") * (min(min_overlap, 1) * (1 - 1e-12))).cast("int")
    min_span_score = F.expr(
        """array_min(transform(sequence(1, size(shares) - width + 1),
            first -> aggregate(slice(shares, first, width), 0D, (sum, share) -> sum + share)))"""
    )
    boost = F.greatest(min_score / min_span_score, F.lit(1.0)).alias("boost")
    boosts = ordered_shares.withColumn("width", width).select("item", "piece", boost)
    impact = F.ceil(SCORE_SCALE * F.col("share") * F.col("boost")).alias("impact")
    return lookup_join(weights, boosts, ["item", "piece"], "inner").select(
        "item", "piece", "own_score", "boost", "term", impact
    )


class _ItemIndex:
    """Index of one shard of items: chunk postings for retrieval and item terms for verification."""

    def __init__(self, items: pa.Table, postings: pa.Table, run_words: int):
        items = items.sort_by("item")
        terms = items["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.terms = encoded.indices.to_numpy()
        self.offsets = counts_to_offsets(terms.value_lengths().to_numpy())
        self.item_ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        self.run_words = run_words
        self.runs = np.unique(self._runs_of(self.terms))
        # Chunks with similar self-scores have similar impacts, so sorting keeps block maxima tight.
        postings = postings.sort_by(
            [(key, "ascending") for key in ("own_score", "item", "piece")]
        )
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        chunk_offsets = run_offsets(item_indices, postings["piece"].to_numpy())
        self.item_of_piece = item_indices[chunk_offsets[:-1]]
        self.full_scores = (
            SCORE_SCALE * postings["boost"].to_numpy()[chunk_offsets[:-1]]
        )
        self.pieces = BlockMaxIndex(
            pc.index_in(postings["term"], self.vocabulary).to_numpy(),
            row_indices(chunk_offsets),
            postings["impact"].to_numpy(),
        )

    def leaks(
        self, docs: pa.RecordBatch, min_score: float, min_overlap: float
    ) -> Iterator[dict]:
        words = TokenisedTexts.terms(docs["text"])
        term_ids = (
            pc.index_in(words.spellings, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        queries, offsets, doc_indices = self._passages(term_ids, words.offsets)
        best_scores: dict[tuple[int, int], float] = defaultdict(float)
        hit_batches = self.pieces.retrieve(queries, offsets, min_score * SCORE_SCALE)
        # Short chunks often match by chance, mostly in documents that would fail verification.
        is_candidate = self._share_a_run(term_ids, words.offsets)[doc_indices]
        for hits in hit_batches:
            passages, chunks, scores = (
                column[is_candidate[hits[0]]] for column in hits
            )
            pairs = zip(doc_indices[passages], self.item_of_piece[chunks])
            for pair, score in zip(pairs, scores / self.full_scores[chunks]):
                best_scores[pair] = max(best_scores[pair], min(score, 1.0))

        @cache
        def hash_doc_ngrams(doc_index: int) -> np.ndarray:
            start, end = words.offsets[doc_index : doc_index + 2]
            return np.sort(self._runs_of(term_ids[start:end]))

        for (doc_index, item_index), score in best_scores.items():
            item_terms = self.terms[
                self.offsets[item_index] : self.offsets[item_index + 1]
            ]
            ngrams = self._runs_of(item_terms)
            doc_ngrams = hash_doc_ngrams(doc_index)
            (match_starts,) = np.nonzero(
                doc_ngrams.searchsorted(ngrams)
                < doc_ngrams.searchsorted(ngrams, "right")
            )
            overlap = interval_mask(
                match_starts, match_starts + self.run_words, len(item_terms)
            )
            parts = np.split(overlap, [self.asked[item_index]])
            question_overlap, answer_overlap = (
                part.mean() if len(part) else None for part in parts
            )
            if max(overlap.mean(), question_overlap or 0) >= min_overlap:
                ids = docs["doc_id"][doc_index].as_py(), self.item_ids[item_index]
                yield dict(
                    zip(
                        _LEAKS_SCHEMA.names,
                        (*ids, score, question_overlap, answer_overlap),
                    )
                )

    def _runs_of(self, term_ids: np.ndarray) -> np.ndarray:
        return window_hashes(mix64(term_ids.astype(np.uint64)), self.run_words)

    def _share_a_run(self, term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag documents that share a word n-gram with any item. False positives are possible."""
        oov_cumsum = counts_to_offsets(term_ids < 0)
        starts = np.flatnonzero(
            oov_cumsum[self.run_words :] == oov_cumsum[: -self.run_words]
        )
        ngrams = self._runs_of(term_ids)[starts]
        match_starts = starts[
            self.runs.take(self.runs.searchsorted(ngrams), mode="clip") == ngrams
        ]
        return np.diff(match_starts.searchsorted(offsets)) > 0

    def _passages(
        self, term_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each passage's distinct indexed terms, plus passage offsets and document indices."""
        counts = np.maximum((np.diff(offsets) - 1) // CHUNK_WORDS, 1)
        doc_indices = row_indices(counts_to_offsets(counts))
        starts = offsets[doc_indices] + CHUNK_WORDS * concat_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.minimum(starts + 2 * CHUNK_WORDS, offsets[doc_indices + 1])
        in_vocab = np.flatnonzero(term_ids >= 0)
        starts = np.searchsorted(in_vocab, starts)
        ends = np.searchsorted(in_vocab, ends)
        key_prefixes = np.arange(len(starts) + 1) << 32
        keys = (
            np.repeat(key_prefixes[:-1], ends - starts)
            + term_ids[in_vocab][concat_ranges(starts, ends - starts)]
        )
        keys = sorted_distinct(keys)
        return keys & 0xFFFFFFFF, np.searchsorted(keys, key_prefixes), doc_indices
