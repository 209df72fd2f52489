"""Additive models over categorical terms, trained and saved as Spark ML pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tierwell.errors import InvalidArgumentError, ConvergenceError
from tierwell.functions.money import is_finite
from tierwell.tables.scratch import scratch_folder, materialize_with_metric


@dataclass(frozen=True)
class AdditiveModel:
    """A linear or logistic regression with one coefficient per category of each term.

    Null is treated as its own category and unseen categories contribute nothing, so every row
    gets a finite prediction, even with extreme inputs.

    Attributes:
        terms: SQL expressions used as categorical features.
        target: SQL expression for the label: numeric, or boolean if ``binary``.
        binary: Whether to predict a probability by logistic regression.
        hash_bits: Features are hashed into ``2 ** hash_bits`` buckets to bound the model size.
        prior_rows: L2 regularization strength, expressed as an equivalent number of rows.
        huber_error: Huber threshold for the residuals of a numeric target. Caps the influence
            of outliers, while values supported by many rows are still fitted in full.
        tolerance: Training stops when the relative improvement in loss falls below this value.
        iteration_limit: Maximum number of iterations. Reaching it raises ``ConvergenceError``.
    """

    terms: Sequence[str]
    target: str
    binary: bool = False
    hash_bits: int = 16
    prior_rows: float = 2.0
    huber_error: float = 0.5
    tolerance: float = 1e-4
    iteration_limit: int = 2_000

    def train(self, df: DataFrame, path: object) -> None:
        """Fit the model and save the pipeline, including its feature stages, to a new directory.

        Rows with identical terms are first aggregated into one weighted example. This preserves
        the optimum and speeds up each optimizer iteration, especially on large inputs.
        A numeric target is fitted twice, the second time with Huber weights derived from the
        first fit's residuals. Rows with a null, NaN or infinite target are ignored.
        """
        hashes = ", ".join(
            f"xxhash64({index}, {term})" for index, term in enumerate(self.terms)
        )
        term_hasher = SQLTransformer(
            statement=f"SELECT *, array({hashes}) AS _terms FROM __THIS__"
        )
        encoder = HashingTF(
            inputCol="_terms", outputCol="_features", numFeatures=2**self.hash_bits
        )

        target = expr(self.target).cast("double").alias("label")
        df = (
            term_hasher.transform(df)
            .select("_terms", target)
            .filter(is_finite(col("label")))
        )
        model = self._fit(df, encoder, lit(1.0))
        if not self.binary:
            abs_residual = F.abs(col("label") - col("_prediction"))
            weight = self.huber_error / greatest(abs_residual, lit(self.huber_error))
            model = self._fit(model.transform(encoder.transform(df)), encoder, weight)
        PipelineModel([term_hasher, encoder, model]).save(str(path))

    def _fit(self, df: DataFrame, encoder: HashingTF, weight: Column) -> Model:
        label = col("label")
        examples = df.groupBy(
            "_terms", *([label.alias("_class")] if self.binary else [])
        ).agg(
            (F.sum(weight * label) / F.sum(weight)).alias("label"),
            F.sum(weight).alias("weight"),
        )
        with scratch_folder(df.sparkSession) as scratch:
            examples, total_weight = materialize_with_metric(
                examples, F.sum("weight"), scratch / "rows"
            )
            if not total_weight:
                raise InvalidArgumentError("there are no rows to learn from")
            model = (LogisticRegression if self.binary else LinearRegression)(
                featuresCol="_features",
                predictionCol="_prediction",
                weightCol="weight",
                regParam=self.prior_rows / total_weight,
                standardization=False,
                tol=self.tolerance,
                maxIter=self.iteration_limit,
            ).fit(encoder.transform(examples))
        if model.summary.totalIterations >= self.iteration_limit:
            raise ConvergenceError(
                f"the fit was still improving after {self.iteration_limit} steps"
            )
        return model


def score(df: DataFrame, path: object, output_col: str) -> DataFrame:
    """Add the saved model's prediction, or its positive-class probability, as ``output_col``."""
    model = PipelineModel.load(str(path))
    if model.stages[-1].hasParam("probabilityCol"):
        prediction = vector_to_array(col("probability"))[1]
    else:
        prediction = col("_prediction")
    return model.transform(df).select(*df.columns, prediction.alias(output_col))
