"""Bag-of-words classifiers over a ``tokens`` column.

Feature hashing gives each model a fixed size, needs no vocabulary and handles unseen values.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, concat_ws, get, lit

from tidewatch.plans.scratch import cached, create_scratch_folder

NUM_HASHED_FEATURES = 1 << 15
DEFAULT_PROBABILITY = 0.5


def token(name: str, value: Column | str) -> Column:
    """Encode a categorical feature as a ``name=value`` token. Null is its own category."""
    return concat_ws("=", lit(name), value)


def fit_binary(train_df: DataFrame, reg_param: float) -> PipelineModel | None:
    """Fit a logistic regression on the boolean ``label``. Return None if the input is empty."""
    regression = LogisticRegression(
        family="binomial",
        regParam=reg_param,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = _fit(
        [_build_hashing_tf(), regression],
        train_df.selectExpr("tokens", "double(label) AS label"),
    )
    if model is None:
        return None
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized for tasks once it has observed any metrics.
    path = f"{create_scratch_folder(train_df.sparkSession)}/model"
    model.save(path)
    return PipelineModel.load(path)


def with_probability(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with a binary model's ``probability`` for the positive class."""
    passthrough_df = df.drop("tokens")
    if model is None:
        return passthrough_df.withColumn("probability", lit(DEFAULT_PROBABILITY))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(df).select(*passthrough_df.columns, probability)


def fit_multiclass(train_df: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model on the string ``label``. Return None if the input is empty."""
    indexer = StringIndexer(
        inputCol="label", outputCol="index", stringOrderType="alphabetAsc"
    )
    stages = [indexer, _build_hashing_tf(), NaiveBayes(labelCol="index", smoothing=0.3)]
    return _fit(stages, train_df.select("tokens", "label"))


def with_predicted_class(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with a multiclass model's ``predicted_class`` and ``confidence``."""
    passthrough_df = df.drop("tokens")
    if model is None:
        return passthrough_df.selectExpr(
            "*", "string(NULL) AS predicted_class", "double(NULL) AS confidence"
        )
    indexer, *scoring_stages = model.stages
    return (
        PipelineModel(scoring_stages)
        .transform(df)
        .select(
            *passthrough_df.columns,
            get(lit(indexer.labels), col("prediction").cast("int")).alias(
                "predicted_class"
            ),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )
    )


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )


def _fit(stages: list, train_df: DataFrame) -> PipelineModel | None:
    with cached(train_df):
        return Pipeline(stages=stages).fit(train_df) if train_df.count() else None
