"""Jobs that run the text operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Jobs report digests in place of long texts, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import bpe
from martwright.llm.decontamination import find_leaks, split_items
from martwright.llm.html_extraction import extract_main_text
from martwright.llm.language_id import LanguageIdentifier
from martwright.llm.maxscore import quantise, top_matches
from martwright.llm.near_dedup import near_duplicate_groups
from martwright.llm.secret_scan import PATTERN_KINDS, find_secrets
from martwright.llm.substring_dedup import remove_repeated_words
from martwright.llm.suffix_dedup import remove_repeated_bytes
from martwright.llm.toxicity import ClassifierChain
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: item count, closest item and overlap scores."""
    docs = read_table(spark, data_dir, "documents")
    leaks = summarise(
        find_leaks(docs, split_items(read_table(spark, data_dir, "benchmark"))),
        ["doc_id"],
        n_items="count(*)",
        closest_item="max(struct(question_overlap, score, item_id)).item_id",
        score="max(score)",
        question_overlap="max(question_overlap)",
        answer_overlap="max(answer_overlap)",
    )
    return lookup_join(
        docs.select("doc_id"), leaks, "doc_id", match_nulls=True
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_items", "score", "question_overlap", "answer_overlap")
        ),
        "closest_item",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), 50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% and any with a null id from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(fold == 0, F.lit(True))
    )
    result = LanguageIdentifier.fit(docs.where("NOT held_out")).identify(docs)
    return result.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by quantised inner product for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, 5)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list them as ``kind:start:end``."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and report per-document statistics."""
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), 50
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85.

    The smallest id in each cluster is marked as ``kept``.
    """
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), 0.85)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer_path, packed=True, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier chain on the labels (spam, then toxic) and score each document."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    scored = ClassifierChain.fit(docs, labels, ["spam", "toxic"]).predict(docs)
    return scored.selectExpr("doc_id", "is_toxic AS toxic", "p_toxic", "p_spam")
