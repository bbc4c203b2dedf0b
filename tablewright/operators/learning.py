"""Classification, regression and PCA on numeric columns with Spark MLlib."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    PCA,
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import double_literal_sql
from tablewright.operators.quantiles import measure_counts, quantiles

# Clip features to these quantiles, so that outliers such as typos can't distort a linear model.
_CLIP_QUANTILES = {"low": 0.01, "median": 0.5, "high": 0.99}


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a model that adds the most likely ``label``, as a string, in the column ``predicted``.

    The pipeline combines feature preprocessing with a logistic regression. Null and NaN features
    are allowed in both training and scoring.
    """
    preprocess_sql = _impute_and_clip_sql(train_df, features)
    label_indexer = StringIndexer(inputCol=label, outputCol="_label").fit(train_df)
    classifier = LogisticRegression(labelCol="_label", regParam=0.003, maxIter=20)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    stages = [
        *_build_feature_stages([preprocess_sql[name] for name in features]),
        classifier,
        label_decoder,
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def fit_regression(
    train_df: DataFrame, features: Sequence[str], target: str
) -> PipelineModel:
    """Fit a linear model that adds ``prediction``, preprocessing as in :func:`fit_classifier`."""
    preprocess_sql = _impute_and_clip_sql(train_df, [*features, target])
    regressor = LinearRegression(labelCol="_target", regParam=1.0, solver="normal")
    stages = [
        *_build_feature_stages([preprocess_sql[name] for name in features]),
        regressor,
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("_target", F.expr(preprocess_sql[target]))
    )


def add_pca_scores(
    df: DataFrame, features: Sequence[str], num_components: int
) -> DataFrame:
    """Project already centred features onto their principal components, as ``score_1`` and so on.

    Each component's sign is chosen so that its largest loading by magnitude is positive.
    """
    components = np.zeros((num_components, len(features)))
    if len(df.take(2)) == 2:
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(df)
        components = (
            PCA(k=num_components, inputCol="features").fit(vectors).pc.toArray().T
        )
    scores = {}
    for index, component in enumerate(components, start=1):
        weights = component * np.sign(component[np.abs(component).argmax()])
        terms = (
            f"`{name}` * {double_literal_sql(weight)}"
            for name, weight in zip(features, weights)
        )
        scores[f"score_{index}"] = F.expr(" + ".join(terms))
    return df.withColumns(scores)


def _impute_and_clip_sql(train_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return SQL for each column that imputes missing values with the median and clips outliers."""
    expressions = dict.fromkeys(columns, "0D")
    for row in quantiles(
        measure_counts(train_df, columns), ["measure"], _CLIP_QUANTILES
    ).collect():
        low, median, high = (double_literal_sql(row[name]) for name in _CLIP_QUANTILES)
        imputed = f"nanvl(ifnull(`{row.measure}`, {median}), {median})"
        expressions[row.measure] = f"greatest({low}, least({high}, {imputed}))"
    return expressions


def _build_feature_stages(expressions: Sequence[str]) -> list[Transformer]:
    """Build stages, saved with the model, that assemble SQL expressions into a feature vector."""
    feature_columns = [f"_feature_{index}" for index in range(len(expressions))]
    select_list = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(expressions, feature_columns)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
    ]
