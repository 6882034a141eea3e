"""Prepare a corpus: filter by language, deduplicate, decontaminate, redact secrets and tokenise.

Each stage takes the session, the previous stage's output and the input table directory. Its output
is written to Parquet and read back, so losing an executor recomputes at most one stage and
intermediate results can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm import bpe
from martwright.llm.decontamination import find_leaks, split_items
from martwright.llm.language_id import LanguageIdentifier
from martwright.llm.near_dedup import near_duplicate_groups
from martwright.llm.queries import read_table
from martwright.llm.runtime import materialise
from martwright.llm.secret_scan import redact_secrets
from martwright.operators.joins import anti_join
from martwright.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop the documents it rejects.

    Rows whose text is null or has no letters are dropped. The remaining rows are unchanged.
    """
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    return (
        LanguageIdentifier.fit(docs)
        .identify(wrapped_df)
        .where("NOT rejected")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% similarity on five-word shingles).

    Documents with no words or a null id are kept. Rows with the same id and text are deduplicated.
    """
    duplicates_df = near_duplicate_groups(docs, 0.8).where("NOT kept").select("doc_id")
    wrapped_df = docs.select(
        "doc_id", F.md5("text").alias("digest"), F.struct("*").alias("row")
    )
    window = Window.partitionBy("doc_id", "digest").orderBy(
        F.xxhash64(F.to_json("row"))
    )
    ranked_df = wrapped_df.join(duplicates_df, "doc_id", "anti").withColumn(
        "place", F.row_number().over(window)
    )
    return ranked_df.where("place = 1").select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table.

    All rows with a contaminated id are dropped, using null-safe id matching. Null and empty texts
    never match a benchmark item.
    """
    leaks_df = find_leaks(docs, split_items(read_table(spark, sf_dir, "benchmark")))
    return anti_join(docs, materialise(leaks_df.select("doc_id").distinct()))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept; null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and the SHA-256 digest of the decoded text.

    All rows are kept, with their id, language and source. Null text produces no tokens.
    """
    tokens_df = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), round_trip=True
    )
    return tokens_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to ``<name>.parquet``.

    ``out_dir`` must not already contain these tables. It defaults to a new directory under the
    shared scratch directory.
    """
    out_dir = out_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"{out_dir}/{name}.parquet")
    return docs
