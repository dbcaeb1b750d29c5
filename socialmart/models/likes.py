"""Predict likes from brand, campaign, format and posting time, as a benchmark for new posts."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import to_utc_date
from socialmart.operators.frames import alias_columns
from socialmart.plans.curated.current import POST_KEY, get_latest_posts
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize, run_concurrently, scratch_folder

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2026, 9, 1, tzinfo=UTC)

_PAGE_KEY = ["platform", "page"]
_FEATURE_COLUMNS = ["campaign_category", "format", "weekday", "day_part"]

# Weight of the prior, in posts, used to shrink each page's mean toward the global mean.
_PRIOR_POSTS = 1


@dataclass(frozen=True)
class LikesModel:
    """Per-page offsets (levels) plus a ridge regression of the residuals on post features.

    The number of pages grows with the data, so offsets are joined from a lookup table rather than
    stored as coefficients. The intercept is the global mean, which unseen pages fall back to.
    """

    page_levels: DataFrame
    regression: PipelineModel

    @classmethod
    def train(cls, posts: DataFrame, global_mean: float) -> Self:
        """Fit on `posts` from `with_features`, where `global_mean` is the mean of `actual`."""
        level_sql = f"sum(actual - {global_mean}D) / (count(*) + {_PRIOR_POSTS})"
        page_levels = materialize(
            posts.groupBy(*_PAGE_KEY).agg(*alias_columns(level=level_sql)),
            "page-levels",
        )
        residuals = posts.join(page_levels, _PAGE_KEY).withColumn(
            "label", F.expr("actual - level")
        )
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=512
        )
        estimator = LinearRegression(solver="normal", regParam=0.01)
        return cls(
            page_levels,
            PipelineModel([hasher, estimator.fit(hasher.transform(residuals))]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`."""
        page_levels = spark.read.parquet(f"{path}/page_levels")
        return cls(page_levels, PipelineModel.load(f"{path}/regression"))

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        overwrite(self.page_levels, f"{path}/page_levels")
        self.regression.write().overwrite().save(f"{path}/regression")

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add `predicted`, the expected `log1p(likes)`, to posts that have the feature columns."""
        scored = self.regression.transform(
            posts.join(self.page_levels, _PAGE_KEY, "left")
        )
        return scored.selectExpr(
            *posts.columns, "prediction + coalesce(level, 0) AS predicted"
        )


def with_features(posts: DataFrame) -> DataFrame:
    """Return posts with the features available at publication time and the target `actual`."""
    return posts.select(
        *POST_KEY,
        "page",
        "posted_at",
        "campaign_category",
        *alias_columns(
            format="concat(platform, ' ', post_format)",
            weekday=F.dayname(to_utc_date("posted_at")),
            day_part="string(pmod(unix_seconds(posted_at), 24 * 3600) DIV (3 * 3600))",
            actual="log1p(likes)",
        ),
    )


def likes_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on posts before `cutoff` and predict `log1p(likes)` for posts at or after it.

    The model is saved to `<output_dir>/likes_model`. The RMSE of the model and of a baseline that
    always predicts the mean is written to `<output_dir>/likes_model_error`.
    """
    model_dir = f"{output_dir or scratch_folder(spark, 'models')}/likes_model"
    valid_posts = get_latest_posts(InputTables(spark, input_dir)).dropna(
        subset=["likes", "posted_at"]
    )
    posts = materialize(with_features(valid_posts), "examples")
    is_training = F.col("posted_at") < cutoff
    output_cols = [*POST_KEY, "page", "actual"]

    global_mean = posts.filter(is_training).agg(F.avg("actual")).first()[0]
    if global_mean is None:
        log.warning("Nothing to learn from, so %s was not written", model_dir)
        return posts.selectExpr(*output_cols, "double(NULL) AS predicted")

    model = LikesModel.train(posts.filter(is_training), global_mean)
    scored = model.predict(posts.filter(~is_training))
    error_metrics = scored.agg(
        *alias_columns(
            posts="count(*)",
            model_rmse="sqrt(avg(pow(actual - predicted, 2)))",
            baseline_rmse=f"sqrt(avg(pow(actual - {global_mean}D, 2)))",
        )
    )
    write_results = run_concurrently(
        spark,
        model=lambda: model.save(model_dir),
        error=lambda: overwrite(error_metrics, f"{model_dir}_error").first(),
    )
    log.info("Saved %s: %s", model_dir, write_results["error"].asDict())
    return scored.select(*output_cols, "predicted")
