"""Model complaint topics in reviews and help desk messages, per product category."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import words
from martwright.models.reviews import WORD_BUCKETS, tokenise_reviews
from martwright.models.training import train_pipeline
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name, semi_join
from martwright.operators.ranks import get_top_n_per_key
from martwright.plans.marketplace import FOLLOWUPS, ITEMS, REVIEWS
from martwright.plans.star.tables import DIM_PRODUCT, with_category
from martwright.session import checkpoint, run_concurrently
from martwright.sources.files import Location
from martwright.sources.lake import Lake

# Number of full passes over the complaints when fitting the review topic model.
LDA_ITERATIONS = 12
# k-means can converge to a local optimum that merges two topics, so keep the best of several runs.
CLUSTER_STARTS = 3
TOP_WORDS = 8
# Sentinel topic for complaints with no informative words.
NO_TOPIC = -1


def select_complaint_words(reviews: DataFrame) -> DataFrame:
    """Select each complaint's words that are significantly overrepresented in complaints.

    This needs no stop word list, so it works in any language.
    """
    tokens = reviews.selectExpr(
        "* EXCEPT (words)", "explode(array_distinct(words)) AS word"
    )
    counts = checkpoint(
        summarise(tokens, ["word"], uses="count(*)", hits="count_if(is_complaint)")
    )
    base_rate = counts.selectExpr("sum(hits) / (sum(uses) + 1)").scalar()
    z_score = "try_divide(hits - uses * share, sqrt(uses * share * (1 - share)))"
    significant_words = counts.withColumn("share", base_rate).where(f"{z_score} > 2")
    return semi_join(tokens.where("is_complaint"), significant_words.select("word"))


def _lda_topic_mixtures(
    tokens: DataFrame, model_dir: Location, topics: int
) -> DataFrame:
    """Fit LDA and return each non-empty complaint's ``words`` and topic mixture (``shares``)."""
    documents = checkpoint(
        summarise(tokens, REVIEWS.key, words="sort_array(collect_list(word))")
    )
    hashing_tf, vocab_size = _build_hashing_tf(documents)
    # Scale the prior so that empty hash buckets do not inflate it and suppress smaller topics.
    load_factor = vocab_size / hashing_tf.getNumFeatures()
    priors = {
        "topicConcentration": load_factor / topics,
        "optimizeDocConcentration": False,
    }
    lda = LDA(
        k=topics,
        maxIter=LDA_ITERATIONS,
        subsamplingRate=1,
        learningOffset=1,
        seed=1,
        **priors,
    )
    if (model := train_pipeline([hashing_tf, lda], documents, model_dir)) is None:
        return documents.withColumn("shares", F.array(F.lit(0.0)))
    shares = vector_to_array("topicDistribution").alias("shares")
    return checkpoint(model.transform(documents).select(*documents.columns, shares))


def _cluster_messages(
    messages: DataFrame, model_dir: Location, topics: int
) -> DataFrame:
    """Assign each message with ``words`` to a single topic, one-hot encoded in ``shares``.

    There is no baseline of non-complaint messages for filtering out common words, which would
    dominate LDA. This uses spherical k-means on TF-IDF vectors instead.
    """
    documents = messages.where("size(words) > 0")
    if documents.isEmpty():
        return documents.withColumn("shares", F.array(F.lit(0.0)))
    hashing_tf, _ = _build_hashing_tf(documents)
    # Add an empty document so that a word present in every message still has a non-zero IDF.
    empty_doc = documents.sparkSession.range(1).selectExpr(
        "cast(array() AS array<string>) AS words"
    )
    term_counts = hashing_tf.transform(union_by_name([documents, empty_doc]))
    idf_model = IDF(inputCol="features", outputCol="weighed").fit(term_counts)
    train_df = idf_model.transform(hashing_tf.transform(documents))
    # Spark's default initialisation tends to merge several topics into one cluster on sparse text.
    params = {"k": topics, "distanceMeasure": "cosine", "initMode": "random"}
    estimators = (
        KMeans(featuresCol="weighed", seed=n, **params) for n in range(CLUSTER_STARTS)
    )
    models = run_concurrently(
        documents.sparkSession,
        *(partial(kmeans.fit, train_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    model = train_pipeline([hashing_tf, idf_model, best_model], documents, model_dir)
    shares = f"transform(sequence(0, {topics - 1}), topic -> double(topic = prediction)) AS shares"
    return checkpoint(model.transform(documents).selectExpr(*documents.columns, shares))


def _build_hashing_tf(documents: DataFrame) -> tuple[HashingTF, int]:
    """Return a ``HashingTF`` that maps ``words`` to ``features``, and the vocabulary size."""
    # Hashing keeps every word; allocating several buckets per word limits collisions.
    vocab_size = documents.select(F.explode("words")).distinct().count()
    num_buckets = min(8 * max(vocab_size, 128), WORD_BUCKETS)
    return (
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_buckets),
        vocab_size,
    )


def topics_by_category(
    complaints: DataFrame, mixtures: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute topic weights per product category.

    ``complaints`` holds the complaint key columns, including ``order_id``. Each order with a
    complaint is split proportionally across topics, where -1 means "no topic". An order counts
    towards every category it contains, or towards the null category if it has no items.
    ``orders`` sums those shares, and a category's ``weight`` values sum to 1.
    """
    topic_shares = F.posexplode_outer("shares").alias("topic", "share")
    top_words = _top_words(mixtures.select("words", topic_shares).where("share > 0"))
    complaint_topics = lookup_join(
        complaints, mixtures, complaints.columns, match_nulls=True
    )
    order_shares = summarise(
        complaint_topics.select("order_id", topic_shares).fillna(
            {"topic": NO_TOPIC, "share": 1.0}
        ),
        ["order_id", "topic"],
        share="sum(share) / sum(sum(share)) OVER (PARTITION BY order_id)",
    )
    categories = (
        with_category(items, products).select("order_id", "category").distinct()
    )
    weights = summarise(
        lookup_join(order_shares.where("share > 0"), categories, "order_id"),
        ["category", "topic"],
        orders="sum(share)",
        weight="sum(share) / sum(sum(share)) OVER (PARTITION BY category)",
    )
    return weights.join(top_words, "topic", "left").selectExpr(
        "category",
        "topic",
        "coalesce(top_words, array()) AS top_words",
        "orders",
        "weight",
    )


def _top_words(doc_topics: DataFrame) -> DataFrame:
    """Return the most overrepresented words in each topic, relative to the topic's size."""
    size_sql = "sum(share * size(words))"
    topic_sizes = summarise(
        doc_topics, ["topic"], size=f"{size_sql} / sum({size_sql}) OVER ()"
    )
    word_counts = summarise(
        doc_topics.withColumn("word", F.explode("words")),
        ["topic", "word"],
        own="sum(share)",
        total="sum(sum(share)) OVER (PARTITION BY word)",
    )
    order_by = "(own - size * total) / sqrt(total) DESC, own DESC, word"
    return summarise(
        get_top_n_per_key(
            lookup_join(word_counts, topic_sizes, "topic"),
            ["topic"],
            order_by,
            TOP_WORDS,
        ),
        ["topic"],
        top_words="sort_array(collect_list(struct(rank, word))).word",
    )


def review_complaint_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, topics: int = 6
) -> DataFrame:
    """Extract topics from poor reviews and compute their weights per product category."""
    lake = Lake(spark, data_dir)
    model_dir = Lake(spark, out_dir).root / "complaint_topics/model"
    reviews = checkpoint(tokenise_reviews(lake.get(REVIEWS.silver)))
    mixtures = _lda_topic_mixtures(select_complaint_words(reviews), model_dir, topics)
    complaints = reviews.where("is_complaint").select(*REVIEWS.key)
    return topics_by_category(
        complaints, mixtures, lake.get(ITEMS.silver), lake.get(DIM_PRODUCT)
    )


def followup_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, topics: int = 12
) -> DataFrame:
    """Extract topics from help desk messages and compute their weights per product category.

    Each current message is assigned to its nearest topic, or to ``NO_TOPIC`` if it has no letters.
    """
    lake = Lake(spark, data_dir)
    model_dir = Lake(spark, out_dir).root / "followup_topics/model"
    key_cols = ["followup_id", "order_id"]
    tokens = F.filter(
        F.array_distinct(words(F.col("message"))), lambda word: word.rlike(r"\p{L}")
    )
    messages = checkpoint(
        lake.get(FOLLOWUPS.silver).select(*key_cols, tokens.alias("words"))
    )
    mixtures = _cluster_messages(messages, model_dir, topics)
    complaints = messages.select(*key_cols)
    return topics_by_category(
        complaints, mixtures, lake.get(ITEMS.silver), lake.get(DIM_PRODUCT)
    )
