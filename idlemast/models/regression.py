"""Regularized linear models that return a prediction for every row, even with little or no training data.

Models are fitted with Spark ML and applied as plain SQL expressions, so scoring needs no feature vectors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.operators.keyed import join_salted_summary, build_salted_summary
from idlemast.workspace import materialize, run_concurrently

Scorer = Callable[[DataFrame, str], DataFrame]

_REGULARIZATION = 0.01
_NUM_FOLDS = 4
# Towers are hashed into buckets (the ``lot`` and ``_lot`` columns), and buckets are assigned to folds.
_NUM_BUCKETS = 4 * _NUM_FOLDS
_BUCKET_EXPR = f"int(pmod(xxhash64(site_no), {_NUM_BUCKETS}))"
# Pseudo-count that shrinks each category value's target mean towards the global mean.
_SMOOTHING = 2


@dataclass(frozen=True)
class FeatureSpec:
    """The input columns of a model, in addition to ``site_no``.

    Missing numeric features are imputed as 0, so they should be centered on a typical value. Categorical features
    are target-encoded from the other towers with the same value, treating null as a value. The encodings stay in a
    DataFrame, so there is no cardinality limit. Unseen values fall back to the global mean.
    """

    numbers: Sequence[str]
    categories: Sequence[str]


class _TargetEncoding:
    """Per-bucket counts and sums of non-null targets, both overall and for each value of each categorical feature."""

    def __init__(self, df: DataFrame, features: FeatureSpec, target: str) -> None:
        self._features, self._target = features, target
        bucketed = df.selectExpr(
            *features.categories,
            f"{_BUCKET_EXPR} AS lot",
            f"double({target}) AS target",
        )
        bucket_stats = (
            bucketed.groupBy("lot")
            .agg(F.count("*"), F.count("target"), F.sum("target"))
            .collect()
        )
        self.lots = {
            bucket: (target_count, target_sum)
            for bucket, _, target_count, target_sum in bucket_stats
            if target_count
        }
        sums = [
            f"coalesce(sum(target) FILTER (WHERE lot = {bucket}), 0)"
            for bucket in range(_NUM_BUCKETS)
        ]
        counts = [
            f"count(target) FILTER (WHERE lot = {bucket})"
            for bucket in range(_NUM_BUCKETS)
        ]
        target_stats = F.expr(
            f"struct(array({', '.join(sums)}) AS sums, array({', '.join(counts)}) AS counts) AS _tallies"
        )
        values = bucketed.withColumn(
            "_value", F.explode(F.array(*map(_value, features.categories)))
        )
        summary = values.groupBy("_value").agg(
            F.count("*").alias("_members"), target_stats
        )
        self._values = build_salted_summary(
            summary,
            "_members",
            len(features.categories) * sum(row[1] for row in bucket_stats),
        )

    def with_tallies(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket (``_lot``) and the target statistics for each of its categorical values."""
        row_hash = F.xxhash64(*df.columns)
        for name in self._features.categories:
            df = join_salted_summary(
                df.withColumn("_value", _value(name)), self._values, "_value", row_hash
            )
            df = df.withColumnRenamed("_tallies", f"_{name}").drop("_value", "_members")
        return df.withColumn("_lot", F.expr(_BUCKET_EXPR))

    def examples(self, with_stats: DataFrame, buckets: Sequence[int]) -> DataFrame:
        """Build Spark ML training data from the labeled rows in ``buckets``.

        Each row's own bucket is excluded from its category means to avoid target leakage.
        """
        vector = array_to_vector(
            F.expr(f"array({', '.join(self._inputs(buckets, without_own=True))})")
        )
        labeled = with_stats.filter(
            F.col("_lot").isin(*buckets) & F.isnotnull(self._target)
        )
        return labeled.select(
            vector.alias("features"), F.col(self._target).cast("double").alias("label")
        )

    def margin(
        self,
        model: LinearRegressionModel | LogisticRegressionModel,
        buckets: Sequence[int],
    ) -> Column:
        """Return the linear predictor of a model fitted on ``buckets``. Requires the ``with_tallies`` columns."""
        terms = zip(
            model.coefficients.toArray().tolist(),
            self._inputs(buckets, without_own=False),
        )
        return F.expr(
            " + ".join(
                [
                    f"({model.intercept!r}D)",
                    *[f"({weight!r}D) * {term}" for weight, term in terms],
                ]
            )
        )

    def _inputs(self, buckets: Sequence[int], without_own: bool) -> list[str]:
        target_count, target_sum = map(sum, zip(*map(self.lots.get, buckets)))

        def sum_buckets(stat: str) -> str:
            return f"({' + '.join(f'{stat}[{bucket}]' for bucket in buckets)}{f' - {stat}[_lot]' * without_own})"

        def encode_category(name: str) -> str:
            count = sum_buckets(f"_{name}.counts")
            return f"round(({sum_buckets(f'_{name}.sums')} - ({target_sum / target_count!r}D) * {count}) / ({count} + {_SMOOTHING}), 9)"

        numeric_features = [
            f"coalesce(double({name}), 0)" for name in self._features.numbers
        ]
        return [*numeric_features, *map(encode_category, self._features.categories)]


def fit_logistic_scorer(
    training_df: DataFrame, features: FeatureSpec, label_col: str
) -> Scorer:
    """Fit a logistic regression on the boolean ``label_col`` and return a scorer that adds a probability column.

    Unless the training data contains both classes, every row gets the Laplace-smoothed positive rate.
    """
    total, positive = training_df.agg(F.count(label_col), F.count_if(label_col)).first()
    if positive in (0, total):
        return lambda df, output_col: df.withColumn(
            output_col, F.lit((positive + 1) / (total + 2))
        )
    encoding = _TargetEncoding(training_df, features, label_col)
    buckets = sorted(encoding.lots)
    estimator = LogisticRegression(regParam=_REGULARIZATION, maxIter=50, tol=1e-4)
    model = estimator.fit(
        encoding.examples(encoding.with_tallies(training_df), buckets)
    )
    probability = 1 / (1 + F.exp(-encoding.margin(model, buckets)))
    return lambda df, output_col: encoding.with_tallies(df).select(
        *df.columns, probability.alias(output_col)
    )


def with_out_of_fold_estimate(
    df: DataFrame,
    features: FeatureSpec,
    target: str,
    output_col: str,
    default: float,
    variance_share: float = 0.0,
) -> DataFrame:
    """Add an out-of-fold ridge regression estimate of ``target``, trained without the row's own tower.

    Towers are assigned to folds by a hash of ``site_no``. Each fold is predicted from the other folds' non-null
    targets, or gets ``default`` if there are none. ``variance_share`` times the model's mean squared error is added:
    0.5 gives the log-normal bias correction, turning an estimated log into the log of the mean. ``df`` should be
    materialized.
    """
    encoding = _TargetEncoding(df, features, target)
    with_stats = materialize(encoding.with_tallies(df))

    def predict_fold(fold: int, buckets: list[int]) -> Column:
        model = LinearRegression(regParam=_REGULARIZATION, solver="normal").fit(
            encoding.examples(with_stats, buckets)
        )
        bias_correction = (
            variance_share and variance_share * model.summary.meanSquaredError
        )
        return F.when(
            F.col("_lot") % _NUM_FOLDS == fold,
            encoding.margin(model, buckets) + bias_correction,
        )

    train_buckets = {
        fold: [
            bucket for bucket in sorted(encoding.lots) if bucket % _NUM_FOLDS != fold
        ]
        for fold in range(_NUM_FOLDS)
    }
    estimates = run_concurrently(
        df.sparkSession,
        *[
            partial(predict_fold, fold, buckets)
            for fold, buckets in train_buckets.items()
            if buckets
        ],
    )
    return with_stats.select(
        *df.columns, F.coalesce(*estimates, F.lit(default)).alias(output_col)
    )


def _value(category: str) -> Column:
    """Build a join key from a categorical column's name and value. Using a struct makes the join null-safe."""
    return F.struct(
        F.lit(category).alias("category"), F.col(category).cast("string").alias("value")
    )
