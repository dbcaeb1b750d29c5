"""Single-pass naive Bayes text classifier over hashed unigrams and bigrams."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.operators.frames import alias_columns

# Feature hashing keeps the model size constant regardless of vocabulary size.
_NUM_FEATURES = 2**15
# Most hashed features are unused, so the default smoothing of 1 would overwhelm minority classes.
_SMOOTHING = 0.05

# Match words in any script, emoji and meaningful punctuation. Skip digits (mostly article codes).
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[\p{So}?@%]"


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model that classifies the `text` column of a DataFrame."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, training_df: DataFrame) -> Self | None:
        """Fit a model on the `text` and `label` columns. Return None if there are no examples."""
        indexer = StringIndexer(inputCol="label", outputCol="target").fit(training_df)
        if not indexer.labels:
            return None
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        )
        estimator = NaiveBayes(labelCol="target", smoothing=_SMOOTHING)
        model = estimator.fit(
            hashing_tf.transform(_with_terms(indexer.transform(training_df)))
        )
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        return cls(PipelineModel([hashing_tf, model, decoder]))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved classifier from `path`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to `path`, overwriting any existing model."""
        self.pipeline.write().overwrite().save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` label and its `confidence` for each row's `text`."""
        scored_df = self.pipeline.transform(_with_terms(df))
        confidence = F.array_max(vector_to_array("probability"))
        return scored_df.select(
            *df.columns, "predicted", *alias_columns(confidence=confidence)
        )


def _with_terms(df: DataFrame) -> DataFrame:
    tokenized_df = df.withColumn(
        "words", F.expr(f"regexp_extract_all(lower(text), r'{_TOKEN_PATTERN}', 0)")
    )
    bigrams = "transform(words, (word, at) -> concat(word, ' ', coalesce(get(words, at + 1), '')))"
    return tokenized_df.withColumn("terms", F.expr(f"concat(words, {bigrams})"))
