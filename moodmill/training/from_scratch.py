"""Classifiers for sentences, long documents and dense vectors that need no pretrained model."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import PCA, ElementwiseProduct, HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import cached
from moodmill.functions.examples import NUM_LABELS
from moodmill.functions.logits import argmax
from moodmill.models.bag_of_tokens import LinearClassifier
from moodmill.models.tokenizer import UNLIMITED, Encoder, HashingTokenizer
from moodmill.sources.commits import CommitLog
from moodmill.sources.tables import collect_model_table

# A term is a run of letters and digits, or any other single non-whitespace character.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"

NUM_HASH_FEATURES = 1 << 15
MAX_CLASSES = 10_000

# A chi-squared value that is unlikely to occur by chance, even across 100,000 terms.
_CHI_SQUARED_THRESHOLD = 25
_SMOOTHING = 0.01


def init_text_model(size: int = NUM_HASH_FEATURES) -> LinearClassifier:
    """Create a zero-initialised linear model over the hashed terms of untruncated texts, usable by any trainer."""
    return LinearClassifier(
        Encoder(HashingTokenizer(size), UNLIMITED),
        {"weights": np.zeros((size, NUM_LABELS))},
    )


class DocumentClassifier:
    """A linear classifier over all terms of long documents, suited to scarce labels and imbalanced classes.

    Only a few of a long document's hundreds of terms are predictive, so weighting them equally would overfit.
    Each hashed term is therefore scaled by its chi-squared association with the class, which strongly regularises
    uninformative terms without dropping them. Naive Bayes aggregates the scaled terms into a raw score per class,
    and a logistic regression converts those scores to probabilities. Class weights are balanced. If no term is
    associated with the class, the classifier predicts a uniform distribution.
    """

    def __init__(self, stages: PipelineModel):
        self.stages = stages

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        n_features: int = 1 << 17,
        l2: float = 0.001,
        max_iterations: int = 15,
    ) -> DocumentClassifier:
        """Fit a classifier that predicts ``gt`` from ``sentence``, hashing terms into ``n_features`` buckets."""
        tokenizer = RegexTokenizer(
            inputCol="sentence", outputCol="terms", pattern=TERM_PATTERN, gaps=False
        )
        hasher = HashingTF(
            inputCol="terms", outputCol="present", numFeatures=n_features, binary=True
        )
        with cached(
            hasher.transform(tokenizer.transform(examples)).select("present", "gt")
        ) as features:
            sizes, relevance = _compute_feature_relevance(features, n_features)
            if (n_classes := int(np.count_nonzero(sizes))) < 2 or not relevance.any():
                return cls(PipelineModel([tokenizer]))
            scaler = ElementwiseProduct(
                scalingVec=relevance, inputCol="present", outputCol="scaled"
            )
            weight = F.get(
                F.lit((sizes[sizes > 0].min() / np.maximum(sizes, 1)).tolist()), "gt"
            ).alias("weight")
            labelled = scaler.transform(features).select(
                "scaled", _class_column(F.col("gt"), NUM_LABELS), weight
            )
            bayes = NaiveBayes(
                featuresCol="scaled",
                labelCol="class",
                weightCol="weight",
                smoothing=_SMOOTHING,
            )
            bayes = (
                bayes.setRawPredictionCol("evidence")
                .fit(labelled)
                .setProbabilityCol("")
                .setPredictionCol("")
            )
            with cached(bayes.transform(labelled).drop("scaled")) as raw_scores:
                # All class scores decrease with document length. Decorrelate them so the regression converges.
                pca = PCA(k=n_classes, inputCol="evidence", outputCol="features").fit(
                    raw_scores
                )
                regression = _build_logistic_regression(
                    regParam=l2, weightCol="weight", maxIter=max_iterations
                )
                regression_model = regression.fit(pca.transform(raw_scores))
        return cls(
            PipelineModel([tokenizer, hasher, scaler, bayes, pca, regression_model])
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DocumentClassifier:
        latest = CommitLog(spark, folder).latest()
        if latest is None:
            raise FileNotFoundError(f"no classifier has been saved in {folder}")
        return cls(PipelineModel.load((latest / "stages").path))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier and its text encoder as a new commit in ``folder``."""
        with CommitLog(spark, folder).commit() as staging_dir:
            self.stages.save((staging_dir / "stages").path)

    def classify(self, examples: DataFrame) -> DataFrame:
        """Add ``probs`` and ``pred`` for each ``sentence``, which must not be null."""
        scored = self.stages.transform(examples)
        is_fitted = "probability" in scored.columns
        probs = (
            vector_to_array("probability")
            if is_fitted
            else F.lit([1 / NUM_LABELS] * NUM_LABELS)
        )
        return scored.select(*examples.columns, probs.alias("probs")).withColumn(
            "pred", argmax(F.col("probs"))
        )


class VectorClassifier:
    """A linear classification head over embeddings. ``classes`` lists the known labels in ascending order."""

    def __init__(self, classes: list[int], regression: LogisticRegressionModel):
        self.classes = classes
        self.regression = regression

    @classmethod
    def fit(
        cls, examples: DataFrame, *, l2: float = 0.01, max_iterations: int = 15
    ) -> VectorClassifier | None:
        """Fit a classifier that predicts ``label`` from ``embedding``. Returns None for fewer than two classes."""
        labels = collect_model_table(
            examples.select("label").distinct(), "the set of classes", MAX_CLASSES
        )
        classes = sorted(labels["label"].to_pylist())
        if len(classes) < 2:
            return None
        class_index = F.array_position(F.lit(classes), F.col("label")) - 1
        labelled = examples.select(
            _features_column(), _class_column(class_index, len(classes))
        )
        return cls(
            classes,
            _build_logistic_regression(regParam=l2, maxIter=max_iterations).fit(
                labelled
            ),
        )

    def classify(self, examples: DataFrame) -> DataFrame:
        """Add ``probs`` (one probability per class) and ``pred`` (the most probable label)."""
        scored = self.regression.transform(examples.select("*", _features_column()))
        probs = scored.select(
            *examples.columns, vector_to_array("probability").alias("probs")
        )
        return probs.withColumn(
            "pred", F.get(F.lit(self.classes), argmax(F.col("probs")))
        )


def _compute_feature_relevance(
    features: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class sizes and, per feature, a weight from 0 to 1 that increases with its chi-squared statistic."""
    sizes = np.zeros(NUM_LABELS)
    counts = np.zeros((NUM_LABELS, n_features))
    for gt, size, doc_counts in (
        features.groupBy("gt")
        .agg(F.count("*"), Summarizer.sum(F.col("present")))
        .collect()
    ):
        sizes[gt], counts[gt] = size, doc_counts.toArray().round()
    doc_frequency = counts.sum(axis=0) / max(sizes.sum(), 1)
    deviations = (counts - np.outer(sizes, doc_frequency)) ** 2 / np.maximum(sizes, 1)[
        :, None
    ]
    chi_squared = deviations.sum(axis=0) / np.maximum(
        doc_frequency * (1 - doc_frequency), 1e-12
    )
    return sizes, (chi_squared / (chi_squared + _CHI_SQUARED_THRESHOLD)) ** 2


def _build_logistic_regression(**params) -> LogisticRegression:
    return LogisticRegression(family="multinomial", labelCol="class", **params)


def _features_column() -> Column:
    return array_to_vector(F.col("embedding")).alias("features")


def _class_column(class_index: Column, n_classes: int) -> Column:
    # The metadata sets the number of classes, even if the last class has no training examples.
    return class_index.cast("double").alias(
        "class", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )
