"""K-means clustering to segment brands by campaign mix and discover topics in comments."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import alias_columns
from socialmart.operators.ranking import top_n_per_group
from socialmart.plans.curated.current import get_latest_comments, get_latest_posts
from socialmart.plans.vocabulary import GENERAL, STAR_CAMPAIGNS
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize, run_concurrently

NUM_SEGMENTS = 4
# With fewer posts, a brand's campaign mix is dominated by sampling noise.
MIN_POSTS = 10

NUM_TOPICS = 24
NO_TOPIC = -1
_TERMS_PER_TOPIC = 6

# Each k-means|| initialization step samples points far from the current centers. Spark's default of
# two steps can yield fewer than k centers when most points are duplicates and the rest lie nearby.
_KMEANS_INIT_STEPS = 5


def assign_clusters(
    points: DataFrame, k: int, distance_measure: str = "euclidean", starts: int = 1
) -> DataFrame:
    """Add a `cluster` column by running k-means on `features`, weighted by `weight`.

    k-means can converge to a poor local optimum or leave a cluster empty, so the lowest-cost model
    of `starts` runs is used. With at most `k` distinct points, each gets its own cluster.
    """
    num_clusters = points.select("features").distinct().limit(k).count()
    if num_clusters < 2:
        return points.withColumn("cluster", F.lit(0))
    estimator = KMeans(
        k=num_clusters,
        initSteps=_KMEANS_INIT_STEPS,
        distanceMeasure=distance_measure,
        weightCol="weight",
        predictionCol="cluster",
    )
    fit_tasks = {
        f"seed_{seed}": partial(estimator.fit, points, {estimator.seed: seed})
        for seed in range(starts)
    }
    models = run_concurrently(points.sparkSession, **fit_tasks).values()
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def brand_segments(
    spark: SparkSession, input_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster brands by campaign mix and compute each brand's distance to its cluster centroid."""
    labels = STAR_CAMPAIGNS.labels
    shares_sql = ", ".join(
        f"count_if(campaign_category = '{label}') / count(*)" for label in labels
    )
    posts = get_latest_posts(InputTables(spark, input_dir))
    brands = posts.groupBy("page").agg(
        *alias_columns(posts="count(*)", mix=f"array({shares_sql})")
    )
    brands = materialize(brands.filter(f"posts >= {MIN_POSTS}"), "campaign-mixes")

    points = brands.withColumns(
        {"features": array_to_vector("mix"), "weight": F.lit(1)}
    )
    clustered = assign_clusters(points, segments, starts=3)
    centroid_sql = ", ".join(f"avg(mix[{i}])" for i in range(len(labels)))
    centroids = clustered.groupBy("cluster").agg(
        *alias_columns(centre=f"array({centroid_sql})")
    )
    squared_distance_sql = " + ".join(
        f"pow(mix[{i}] - centre[{i}], 2)" for i in range(len(labels))
    )
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "page",
        "posts",
        "cluster AS segment",
        f"sqrt({squared_distance_sql}) AS distance",
    )


def general_comment_topics(
    spark: SparkSession, input_dir: str, topics: int = NUM_TOPICS, hash_bits: int = 16
) -> DataFrame:
    """Find topics among the comments that no rule matches, as candidates for new intents.

    Comments are clustered on TF-IDF vectors with 2^`hash_bits` hashed features, after stop word
    removal. Each distinct term set is weighted by the square root of its comment count, so that
    high-volume duplicates such as giveaway entries do not dominate small topics. Each topic is
    returned with its comment count, top terms and most frequent comment. Comments with no terms
    are assigned to topic -1.
    """
    comments = get_latest_comments(InputTables(spark, input_dir))
    comments = comments.filter(F.col("customer_intent") == GENERAL)
    text_counts = comments.groupBy("comment_text").agg(
        *alias_columns(comments="count(*)")
    )
    # Replace mentions with a placeholder: their presence helps identify a topic, the handle does not.
    masked_text = F.regexp_replace(F.lower("comment_text"), r"@[\w.]+", " @friend ")
    words = F.regexp_extract_all(masked_text, F.lit(r"@?[\p{L}\p{M}]+"), 0)
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    term_sets = text_counts.groupBy(
        *alias_columns(terms=F.sort_array(F.array_except(words, stop_words)))
    ).agg(
        *alias_columns(
            comments="sum(comments)", example="max(struct(comments, comment_text))"
        )
    )
    term_sets = materialize(term_sets, "wordings")

    clustered = term_sets.filter("size(terms) = 0").withColumn(
        "cluster", F.lit(NO_TOPIC)
    )
    non_empty = term_sets.filter("size(terms) > 0").withColumn(
        "weight", F.sqrt("comments")
    )
    if not non_empty.isEmpty():
        hasher = HashingTF(
            inputCol="terms", outputCol="hashed", numFeatures=2**hash_bits
        )
        vectorizer = Pipeline(
            stages=[hasher, IDF(inputCol="hashed", outputCol="features")]
        )
        # Fit with an extra empty document so that no term has zero IDF and no vector is all zeros.
        empty_doc = spark.sql("SELECT CAST(array() AS ARRAY<STRING>) AS terms")
        points = vectorizer.fit(non_empty.select("terms").union(empty_doc)).transform(
            non_empty
        )
        clustered = clustered.unionByName(
            assign_clusters(points, topics, "cosine").select(*clustered.columns)
        )
    return _describe_topics(
        materialize(clustered.withColumnRenamed("cluster", "topic"), "themes")
    )


def _describe_topics(term_sets: DataFrame) -> DataFrame:
    terms = term_sets.selectExpr("topic", "explode(terms) AS term", "comments")
    term_counts = terms.groupBy("topic", "term").agg(
        *alias_columns(uses="sum(comments)")
    )
    ranked_terms = top_n_per_group(
        term_counts, ["topic"], "uses DESC, term", _TERMS_PER_TOPIC
    )
    top_terms = ranked_terms.groupBy("topic").agg(
        *alias_columns(
            top_terms="array_join(sort_array(collect_list(struct(place, term))).term, ', ')"
        )
    )
    topic_stats = term_sets.groupBy("topic").agg(
        *alias_columns(comments="sum(comments)", example="max(example).comment_text")
    )
    return topic_stats.join(top_terms, "topic", "left").selectExpr(
        "topic", "comments", "coalesce(top_terms, '') AS top_terms", "example"
    )
