"""Model and graph jobs: label classifier, unsupervised outliers, collusion clusters."""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.jobs.common import decoded_invoices, scored_invoices, with_scored
from ledgerlens.operators import graph, models
from ledgerlens.session import work_dir

log = logging.getLogger(__name__)

# Records whose offset is a multiple of this are held out from training.
HOLD_OUT_EVERY = 5


def anomaly_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn planted anomaly labels from invoice numbers; predict the held-out invoices.

    Trains on records whose offset is not a multiple of five, saves the model
    under the checkpoint root, stores and logs held-out accuracy and per-class
    recall beside it, writes the held-out predictions there too and returns
    them: one predicted label per held-out record.
    """
    examples = models.labelled_examples(decoded_invoices(spark, data_dir, keep=("partition_id", "record_offset")))
    # Training makes several passes (label index, tree metadata, training input,
    # evaluation); keeping the decoded examples avoids re-parsing the JSON each time.
    examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
    held = F.col("record_offset") % HOLD_OUT_EVERY == 0
    folder = work_dir(spark, "anomaly-classifier")
    try:
        report = models.train_anomaly_classifier(examples.where(~held), examples.where(held), f"{folder}/model")
        metrics = {"accuracy": report.accuracy, "recall": report.recall}
        spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode("overwrite").text(f"{folder}/metrics")
        log.warning("anomaly classifier held-out metrics %s", json.dumps(metrics))
        predictions = report.model.transform(examples.where(held)).select("partition_id", "record_offset", "predicted_label")
        predictions.write.parquet(f"{folder}/predictions")
    finally:
        examples.unpersist()
    return spark.read.parquet(f"{folder}/predictions")


def billing_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust per-subcontractor outlier scores of invoice amounts, hours and rates."""
    return models.billing_outliers(decoded_invoices(spark, data_dir, keep=("partition_id", "record_offset")))


def shared_intervention_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subcontractors linked through jointly billed interventions, grouped into clusters."""
    return graph.shared_intervention_clusters(scored_invoices(spark, data_dir), work_dir(spark, "clusters"))


SHARED_INTERVENTION_CLUSTERS_SQL = with_scored(
    """
, billers AS (
  SELECT DISTINCT intervention_id, subcontractor_id FROM scored
  WHERE invoice_id IS NOT NULL AND intervention_id IS NOT NULL AND subcontractor_id IS NOT NULL
), edges AS (
  SELECT DISTINCT a.subcontractor_id AS src, b.subcontractor_id AS dst
  FROM billers a JOIN billers b ON a.intervention_id = b.intervention_id AND a.subcontractor_id <> b.subcontractor_id
), reach AS (
  SELECT src AS node, dst AS other FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
), labelled AS (
  SELECT node, least(node, min(other)) AS cluster_id FROM reach GROUP BY node
)
SELECT node AS subcontractor_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
"""
).replace("WITH ", "WITH RECURSIVE ", 1)
