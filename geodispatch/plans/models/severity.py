"""Classify incident severity from the description text."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession

from geodispatch.plans.incidents.silver import load_clean_incidents
from geodispatch.workspace import materialize

HOLDOUT_START_DATE = "2024-07-01"
# Fallback prediction when there is no labeled training data.
DEFAULT_SEVERITY = 2

# Feature hashing keeps the model size fixed regardless of the vocabulary size.
_NUM_HASH_FEATURES = 1 << 14
# Most hash buckets are empty, so add-one smoothing would overwhelm the word counts of the rare classes.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class SeverityGrader:
    """Naive Bayes classifier over a case-insensitive bag of words of the description. Training is one aggregation."""

    grades: tuple[int, ...]
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, incidents: DataFrame) -> "SeverityGrader":
        labeled = incidents.where("severity IS NOT NULL")
        grades = tuple(
            sorted(
                row.severity for row in labeled.select("severity").distinct().collect()
            )
        )
        if len(grades) < 2:
            return cls(grades or (DEFAULT_SEVERITY,), None)
        label_expr = f"array_position(array{grades}, severity) - 1 AS label"
        train_df = _with_features(labeled).selectExpr("features", label_expr)
        return cls(
            grades,
            NaiveBayes(
                smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
            ).fit(train_df),
        )

    def grade(self, incidents: DataFrame) -> DataFrame:
        """Add the ``predicted`` severity. An incident without a description gets the majority class."""
        if self.model is None:
            return incidents.selectExpr("*", f"{self.grades[0]} AS predicted")
        scored = self.model.transform(_with_features(incidents))
        return scored.selectExpr(
            *incidents.columns, f"array{self.grades}[int(prediction)] AS predicted"
        )


def _with_features(incidents: DataFrame) -> DataFrame:
    words_expr = (
        r"regexp_extract_all(upper(coalesce(description, '')), r'\p{L}+', 0) AS words"
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(incidents.selectExpr("*", words_expr))


def severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted severity of incidents from July 2024 on, training on the earlier ones.

    A call without a valid severity would otherwise be dispatched as mild. The prediction is never null and uses only
    the description.
    """
    incidents = materialize(load_clean_incidents(spark, data_dir, descriptions=True))
    is_holdout = f"start_time >= TIMESTAMP'{HOLDOUT_START_DATE} 00:00:00Z'"
    grader = SeverityGrader.fit(incidents.where(f"NOT {is_holdout}"))
    return grader.grade(incidents.where(is_holdout)).select(
        "incident_id", "severity", "predicted"
    )
