"""Linear and logistic regression, fitted with Spark ML and scored with column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, create_map, expr, lit

from chaincrew.functions.expressions import named
from chaincrew.sources.workspace import materialize

# Handles constant, duplicate and perfectly separating terms with negligible effect on the fit.
_RIDGE_PENALTY = 1e-5
# Floating-point summation order is nondeterministic; rounding keeps the model reproducible.
_DIGITS = 7
# Keeps a reported probability from being rounded to exactly 0 or 1.
_MIN_PROBABILITY = 1e-15
# Size tasks by value count, not file size: a row of a few bytes expands to hundreds as features.
_VALUES_PER_TASK = 8_000_000


@dataclass(frozen=True)
class ModelInput:
    """A model input column whose null or invalid values are imputed with a default."""

    column: str
    unknown: int
    possible: str = "IS NOT NULL"

    @property
    def value(self) -> str:
        """SQL expression for the imputed value."""
        return f"if({self.column} {self.possible}, {self.column}, {self.unknown})"


def clipped_probability_sql(log_odds: str) -> str:
    """Return SQL for a probability strictly between 0 and 1. Use the log odds for comparisons."""
    sigmoid = f"1 / (1 + exp(-({log_odds})))"
    return f"({_MIN_PROBABILITY}D + (1 - 2 * {_MIN_PROBABILITY}D) * ({sigmoid}))"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per term, a non-null SQL expression over the input columns.

    If ``ceiling`` is set, the model is logistic and the weighted sum is the logit of
    ``target / ceiling``. ``baseline`` is the mean training target, or ``prior`` if the training
    set was empty.
    """

    ceiling: float | None
    baseline: float
    intercept: float
    weights: Mapping[str, float]

    @property
    def weighted_sum(self) -> str:
        """SQL expression for the intercept plus the weighted terms."""
        weighted_terms = [
            f"{weight!r}D * ({term})" for term, weight in sorted(self.weights.items())
        ]
        return " + ".join([f"{self.intercept!r}D", *weighted_terms])

    def predict(self) -> Column:
        """Return a column with the prediction for each row."""
        if self.ceiling is None:
            return expr(self.weighted_sum)
        return expr(f"{self.ceiling!r}D * {clipped_probability_sql(self.weighted_sum)}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a one-row Parquet table."""
        scalar_fields = ("ceiling", "baseline", "intercept")
        map_args = [lit(item) for pair in self.weights.items() for item in pair]
        model_df = spark.range(1, numPartitions=1).select(
            *[
                lit(getattr(self, name)).cast("double").alias(name)
                for name in scalar_fields
            ],
            create_map(*map_args).cast("map<string, double>").alias("weights"),
        )
        model_df.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        return cls(**spark.read.parquet(path).first().asDict())


def fit_linear_model(
    df: DataFrame,
    terms: Sequence[str],
    target: str,
    ceiling: float | None = None,
    prior: float = 0.0,
) -> LinearModel:
    """Fit a linear model of ``target``, or a logistic one if it is bounded by 0 and ``ceiling``.

    ``df`` may be empty and should contain only the target and the terms' input columns. Rows with
    identical inputs are aggregated into one weighted row, which gives the same fit and scans the
    input once. Larger inputs increase the number of tasks rather than their size.
    """
    grouped = df.groupBy(*df.drop(target).columns)
    weighted_df = grouped.agg(*named(weight="count(*)", total=f"double(sum({target}))"))
    weighted_df = materialize(weighted_df, "training")
    n_rows, target_sum, n_groups = weighted_df.selectExpr(
        "sum(weight)", "sum(total)", "count(*)"
    ).first()
    if not n_rows:
        return LinearModel(ceiling, prior, 0.0, {})
    baseline = target_sum / n_rows
    if ceiling is None and n_groups == 1:
        return LinearModel(None, baseline, baseline, {})
    if ceiling is not None and (n_groups == 1 or baseline in (0, ceiling)):
        # Add a pseudocount of 0.5 to each outcome to keep the log odds finite.
        odds = (target_sum / ceiling + 0.5) / (n_rows - target_sum / ceiling + 0.5)
        return LinearModel(ceiling, baseline, math.log(odds), {})

    label_and_weight = named(
        label=f"total / weight / {ceiling or 1}", weight="double(weight)"
    )
    n_tasks = math.ceil(
        n_groups * (len(terms) + len(label_and_weight)) / _VALUES_PER_TASK
    )
    if n_tasks <= weighted_df.rdd.getNumPartitions():
        active_terms = terms
        feature_array = array(*[expr(f"double({term})") for term in terms])
        training_df = weighted_df.select(
            array_to_vector(feature_array).alias("features"), *label_and_weight
        )
    else:
        active_terms = _non_constant_terms(weighted_df, terms) or terms
        training_df = _repartition_training_data(
            weighted_df, active_terms, label_and_weight, n_tasks
        )
    family = "gaussian" if ceiling is None else "binomial"
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY
    )
    try:
        model = estimator.fit(training_df.persist())
    finally:
        training_df.unpersist()
    weights = dict.fromkeys(terms, 0.0)
    weights.update(
        zip(
            active_terms,
            model.coefficients.toArray().round(_DIGITS).tolist(),
            strict=True,
        )
    )
    return LinearModel(ceiling, baseline, round(model.intercept, _DIGITS), weights)


def _non_constant_terms(df: DataFrame, terms: Sequence[str]) -> list[str]:
    """Return the terms that are not constant.

    A constant term gets zero weight, but makes Spark ML fall back to a solver whose result depends
    on task completion order.
    """
    non_constant_mask = df.selectExpr(
        *[f"min({term}) < max({term})" for term in terms]
    ).first()
    return list(compress(terms, non_constant_mask))


def _repartition_training_data(
    df: DataFrame,
    terms: Sequence[str],
    label_and_weight: Sequence[Column],
    n_tasks: int,
) -> DataFrame:
    """Repartition evenly to a multiple of the core count and assemble sparse ``features``."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    features = {f"term_{i}": f"double({term})" for i, term in enumerate(terms)}
    repartitioned_df = df.repartition(n_cores * math.ceil(n_tasks / n_cores))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(
        repartitioned_df.select(*named(**features), *label_and_weight)
    ).drop(*features)
