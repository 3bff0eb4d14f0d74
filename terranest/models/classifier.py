"""A bag-of-tokens classifier, plus the train/test split and evaluation shared by all models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from terranest.runtime.scratch import materialise

_HASH_BUCKETS = 2048
# L2 regularisation strength as an equivalent number of examples, so its effect shrinks as the data grows.
_PRIOR_WEIGHT = 30


def split(
    key: str, is_labelled: str = "true", unlabelled_value: str = "unknown"
) -> Column:
    """Assign labelled rows to ``test`` if their key is divisible by five, and to ``train`` otherwise."""
    return F.expr(
        f"IF({is_labelled}, IF({key} % 5 = 0, 'test', 'train'), '{unlabelled_value}') AS split"
    )


def log_bucket_tokens(name: str, value: str, buckets_per_doubling: float) -> str:
    """Return SQL for two tokens that bucket a number on offset log scales, so similar values share a token."""
    log_value = f"coalesce(log2({value}) * {buckets_per_doubling}, -99)"
    return f"concat('{name}~', floor({log_value})), concat('{name}~~', floor({log_value} + 0.5d))"


def classify(df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence`` to rows with ``split``, ``label`` and ``tokens``.

    Fits a multinomial logistic regression on the training rows only. These are pre-aggregated by
    tokens and label, so each iteration scans the distinct combinations rather than the full table.
    Any training label can be predicted. Both output columns are null if there are no training rows.
    """
    df = materialise(df)
    examples = materialise(
        df.filter("split = 'train'").groupBy("tokens", "label").count()
    )
    label_counts = (
        examples.groupBy("label")
        .agg(F.sum("count").alias("n"))
        .orderBy(F.desc("n"), "label")
    )
    class_sizes = dict(label_counts.collect())
    classes = list(class_sizes)
    labels = F.lit(classes).cast(f"array<{df.schema['label'].dataType.simpleString()}>")

    if len(classes) > 1:
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        )
        indexed = examples.withColumn(
            "label", F.array_position(labels, F.col("label")) - 1
        )
        reg_param = _PRIOR_WEIGHT / sum(class_sizes.values())
        estimator = LogisticRegression(
            family="multinomial", weightCol="count", regParam=reg_param, maxIter=25
        )
        scored = estimator.fit(hashing_tf.transform(indexed)).transform(
            hashing_tf.transform(df)
        )
        # Round so that floating-point noise from task completion order cannot break ties.
        probabilities = F.transform(
            vector_to_array("probability"), lambda p: F.rint(p * 1e6) / 1e6
        )
    else:
        scored = df
        probabilities = F.lit([1.0] * len(classes)).cast("array<double>")
    scored = scored.withColumn("chances", probabilities).withColumn(
        "confidence", F.array_max("chances")
    )
    predicted = F.get(labels, F.expr("int(array_position(chances, confidence)) - 1"))
    return materialise(
        scored.select(*df.columns, predicted.alias("predicted"), "confidence").drop(
            "tokens"
        )
    )


def evaluate_predictions(predictions: DataFrame) -> Row:
    """Return ``n_test``, the test ``accuracy``, and the ``baseline`` accuracy of the majority training label."""
    majority_label = (
        predictions.filter("split = 'train'").select(F.mode("label", True)).scalar()
    )
    test_results = predictions.filter("split = 'test'").select(
        F.expr("int(label <=> predicted) AS hit"),
        (F.col("label") == majority_label).cast("int").alias("is_commonest"),
    )
    return test_results.selectExpr(
        "count(*) AS n_test", "avg(hit) AS accuracy", "avg(is_commonest) AS baseline"
    ).first()
