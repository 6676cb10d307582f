"""A binary classifier for data with a few numeric features and high-cardinality ID columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, greatest, least, lit

from stockwarden.functions.numbers import sum_or_zero
from stockwarden.operators.joins import lookup
from stockwarden.session import materialize, collect_aggregates
from stockwarden.sources import files
from stockwarden.sources.sinks import write_table, write_tables
from stockwarden.sources.tables import SourceError, table_path

DEFAULT_FEATURE_LIMIT = 8.0


def feature_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build feature columns from named SQL expressions, imputing nulls with 0. Features should have roughly unit scale."""
    return [
        F.expr(f"coalesce(double({expr}), 0) AS {name}")
        for name, expr in expressions.items()
    ]


def _clip_feature(feature: str, limit: float) -> Column:
    return least(greatest(feature, lit(-limit)), lit(limit))


@dataclass(frozen=True)
class OddsModel:
    """Models log-odds as a weighted sum of the features plus a learned effect per ID.

    The weights are fitted by logistic regression. Each ID's effect is then one Newton step on the
    residuals, shrunk toward 0 for IDs with few rows. IDs unseen in training get an effect of 0.
    Effects are computed as aggregates because one-hot encoding would need a catalog-sized weight vector.
    Features are clipped to +/- `feature_limit` in both training and scoring, so that a single data entry
    error cannot dominate. Set the limit to infinity to disable clipping.
    """

    intercept: float
    weights: Mapping[str, float]
    effects: Mapping[str, DataFrame]
    feature_limit: float = DEFAULT_FEATURE_LIMIT

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        features: Sequence[str],
        prior_stddevs: Mapping[str, float],
        feature_limit: float = DEFAULT_FEATURE_LIMIT,
    ) -> "OddsModel":
        """Fit to the boolean `label_col`. `prior_stddevs` maps each ID column to its effects' prior standard deviation.

        `train_df` is scanned once for the weights and once per ID column, so materialize it first.
        """
        train_df = train_df.withColumn("label", col(label_col).cast("double"))
        counts = collect_aggregates(
            train_df, rows=count("*"), positive=sum_or_zero("label")
        )
        if 0 < counts["positive"] < counts["rows"]:
            vectors = array_to_vector(
                array(*(_clip_feature(name, feature_limit) for name in features))
            )
            regression = LogisticRegression(regParam=1 / counts["rows"], tol=1e-4)
            fitted = regression.fit(train_df.select("label", vectors.alias("features")))
            intercept = fitted.intercept
            weights = dict(zip(features, fitted.coefficients.toArray().tolist()))
        else:
            intercept = math.log(
                (counts["positive"] + 0.5) / (counts["rows"] - counts["positive"] + 0.5)
            )
            weights = {}
        model = cls(intercept, weights, {}, feature_limit)
        for key, stddev in prior_stddevs.items():
            newton_step = F.expr("sum(label - probability)") / (
                F.expr("sum(probability * (1 - probability))") + stddev**-2
            )
            effect = materialize(
                model.score(train_df)
                .groupBy(key)
                .agg(newton_step.alias(f"{key}_effect"))
            )
            model = replace(model, effects={**model.effects, key: effect})
        return model

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the predicted probability as `output_col`. `df` must contain the feature and ID columns."""
        terms = (
            _clip_feature(feature, self.feature_limit) * weight
            for feature, weight in self.weights.items()
        )
        log_odds = sum(terms, lit(self.intercept))
        joined = df
        for key, effect in self.effects.items():
            joined = lookup(joined, effect, [key], "left")
            log_odds += F.expr(f"coalesce({key}_effect, 0)")
        return joined.select(*df.columns, (1 / (1 + exp(-log_odds))).alias(output_col))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as tables in `model_dir`, overwriting any existing model.

        The `terms` table is truncated first and written last, so an interrupted save cannot leave a loadable mix of two models.
        """
        terms = spark.range(1, numPartitions=1).select(
            lit(self.intercept).alias("intercept"),
            lit(list(self.weights)).cast("array<string>").alias("features"),
            lit(list(self.weights.values())).cast("array<double>").alias("weights"),
            lit(list(self.effects)).cast("array<string>").alias("ids"),
            lit(float(self.feature_limit)).alias("feature_limit"),
        )
        if files.exists(spark, table_path(model_dir, "terms")):
            write_table(terms.limit(0), model_dir, "terms")
        write_tables(
            model_dir,
            **{f"{key}_effects": effect for key, effect in self.effects.items()},
        )
        write_table(terms, model_dir, "terms")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "OddsModel":
        """Load a model written by `save`."""
        path = table_path(model_dir, "terms")
        terms = (
            spark.read.parquet(path).first() if files.is_complete(spark, path) else None
        )
        if terms is None:
            raise SourceError(f"There is no complete model in {model_dir}")
        effects = {
            key: spark.read.parquet(table_path(model_dir, f"{key}_effects"))
            for key in terms.ids
        }
        return cls(
            terms.intercept,
            dict(zip(terms.features, terms.weights)),
            effects,
            terms.feature_limit,
        )
