"""Learned and unsupervised anomaly models over invoice numbers.

The classifier learns planted anomaly labels from the six numeric invoice
fields (and ratios derived from them) with Spark ML's distributed decision
tree; the outlier score compares each invoice with robust statistics of its
own subcontractor's invoices. Neither looks at the rule flags or the label
when scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import INVOICE_NUMBER_FIELDS

# Classes the classifier predicts; a null label means a clean invoice.
CLASSES = ("none", "overbilling", "wrong_rate")
FEATURES = (*INVOICE_NUMBER_FIELDS, "hours_ratio", "rate_ratio", "amount_ratio")


def _ratio(num: str, den: str) -> Column:
    """num / den, or -1 where the ratio is undefined (zero denominator)."""
    return F.when(F.col(den) != 0, F.col(num) / F.col(den)).otherwise(F.lit(-1.0))


def complete_numbers() -> Column:
    """True when the six invoice numbers are all present and not NaN."""
    cond = None
    for name in INVOICE_NUMBER_FIELDS:
        c = F.col(name).isNotNull() & ~F.isnan(name)
        cond = c if cond is None else cond & c
    return cond


def with_features(invoices: DataFrame) -> DataFrame:
    """Add the derived ratio features."""
    return (
        invoices.withColumn("hours_ratio", _ratio("billed_duration", "real_duration"))
        .withColumn("rate_ratio", _ratio("rate_applied", "contract_rate"))
        .withColumn("amount_ratio", _ratio("billed_amount", "expected_amount"))
    )


def labelled_examples(decoded: DataFrame) -> DataFrame:
    """Decoded invoices usable for learning: complete numbers and a known class."""
    label = F.coalesce(F.col("anomaly_type"), F.lit("none"))
    rows = decoded.where(complete_numbers()).withColumn("label_name", label)
    return with_features(rows.where(F.col("label_name").isin(*CLASSES)))


def anomaly_classifier(max_depth: int = 6, seed: int = 42) -> Pipeline:
    """Feature assembly, label indexing, a decision tree and label decoding."""
    # Fixed labels keep every class at its index even if the training rows lack one.
    indexer = StringIndexerModel.from_labels(sorted(CLASSES), inputCol="label_name", outputCol="label")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth, seed=seed)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=sorted(CLASSES))
    return Pipeline(stages=[indexer, assembler, tree, decode])


@dataclass
class ClassifierReport:
    model: PipelineModel
    accuracy: float
    recall: dict


def confusion_counts(predictions: DataFrame) -> dict:
    """(true class, predicted class) -> count, from one aggregate over the predictions."""
    cells = predictions.groupBy("label_name", "predicted_label").count().collect()
    return {(row["label_name"], row["predicted_label"]): row["count"] for row in cells}


def train_anomaly_classifier(train: DataFrame, held_out: DataFrame, model_path: str | None = None) -> ClassifierReport:
    """Fit on ``train``, save the model to ``model_path`` and measure it on ``held_out``.

    Accuracy and per-class recall come from a single confusion-matrix
    aggregate (at most 3 x 3 cells) over the held-out predictions.
    """
    model = anomaly_classifier().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    counts = confusion_counts(model.transform(held_out))
    total = sum(counts.values())
    accuracy = sum(n for (truth, guess), n in counts.items() if truth == guess) / total if total else 0.0
    recall = {}
    for name in sorted(CLASSES):
        actual = sum(n for (truth, _), n in counts.items() if truth == name)
        recall[name] = counts.get((name, name), 0) / actual if actual else 0.0
    return ClassifierReport(model, accuracy, recall)


def predict_anomaly_type(model: PipelineModel, invoices: DataFrame) -> DataFrame:
    """Predicted class per invoice with complete numbers."""
    rows = with_features(invoices.where(complete_numbers()))
    if "label_name" not in rows.columns:
        rows = rows.withColumn("label_name", F.lit("none"))
    return model.transform(rows)


# Robust z-score above which an invoice counts as an outlier.
OUTLIER_THRESHOLD = 3.5
# Spread floor per feature, so a subcontractor with identical invoices does not
# turn tiny deviations into huge scores.
_MIN_SPREAD = {"hours_ratio": 0.02, "rate_ratio": 0.02, "billed_amount": 1.0}


def billing_outliers(decoded_with_position: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Score invoices by how far their hours ratio, rate ratio and amount sit from
    their subcontractor's median, in robust standard deviations (IQR / 1.349).

    The per-subcontractor quantiles come from one partial-aggregating pass.
    The statistics table (one row per subcontractor) is joined back without a
    separate size check, which would compute it twice; adaptive execution
    broadcasts it once the aggregate stage has measured its actual size.
    """
    rows = with_features(decoded_with_position.where(complete_numbers()))
    feats = list(_MIN_SPREAD)
    stats = rows.groupBy("subcontractor_id").agg(
        *[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"_q_{f}") for f in feats]
    )
    stats = stats.withColumnRenamed("subcontractor_id", "_sub")
    joined = rows.join(stats, rows["subcontractor_id"].eqNullSafe(stats["_sub"]), "left")
    zs = []
    for f in feats:
        q = F.col(f"_q_{f}")
        spread = F.greatest((q[2] - q[0]) / F.lit(1.349), F.lit(_MIN_SPREAD[f]))
        zs.append(F.abs(F.col(f) - q[1]) / spread)
    score = F.greatest(*zs)
    return joined.select(
        "partition_id",
        "record_offset",
        "invoice_id",
        "subcontractor_id",
        score.alias("outlier_score"),
        (score > F.lit(threshold)).alias("is_outlier"),
    )
