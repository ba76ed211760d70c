"""A wrapper around a fitted MLlib model and its feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scorebox.sources.scratch import enable_checkpoints


@dataclass(frozen=True)
class Predictor:
    """Adds a prediction column to any DataFrame with the feature columns. Predictions are null if `model` is None."""

    model: PipelineModel | None

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        feature_cols: Sequence[str],
        train_df: DataFrame,
        iterative: bool = True,
    ) -> "Predictor":
        """Fit the estimator, or return a predictor with no model if the training set is empty."""
        enable_checkpoints(train_df.sparkSession)
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        assembled = assembler.transform(train_df)
        if iterative:
            # Iterative fits run many short jobs. Checkpoint so that each does not ship the full lineage with its tasks.
            assembled = assembled.checkpoint()
        return cls(
            None
            if assembled.isEmpty()
            else PipelineModel([assembler, estimator.fit(assembled)])
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.model is None:
            return df.withColumn(output_col, lit(None).cast("double"))
        return self.model.transform(df).select(
            *df.columns, col("prediction").alias(output_col)
        )
