"""The quality classifier: held-out accuracy, shrinkage and odd rows."""

from pyspark.sql import functions as F

from ledgerlens.llm.quality import judge_documents, site_rates, train_quality_model


def test_held_out_documents_are_judged_right(spark, sf_medium):
    documents = spark.read.parquet(f"{sf_medium}/documents.parquet")
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    model = train_quality_model(documents, labels.where("doc_id % 3 != 0"))
    judged = judge_documents(documents, model, F.col("source"), F.col("lang"))
    rows = judged.join(labels, "doc_id").where("doc_id % 3 = 0").select("doc_id", "text", "quality", "toxic", "keep", "evidence").collect()
    wrong = [r for r in rows if r.keep != (r.quality == 1 and r.toxic == 0)]
    assert len(wrong) <= 0.05 * len(rows), [(r.doc_id, r.quality, r.toxic, r.evidence, r.text[:80]) for r in wrong]


def test_sparse_sites_lean_on_their_host(spark):
    rows = [("good", "a", 0.0)] * 500 + [("bad", "a", 1.0)] * 400 + [("bad", "b", 0.0)] + [("new", "a", 1.0)] + [(None, None, 0.0)]
    rates = {(r.host, r.path): r.site_rate for r in site_rates(spark.createDataFrame(rows, "host string, path string, bad double")).collect()}
    assert rates["good", "a"] < 0.1 < rates["new", "a"] < rates["bad", "b"] < rates["bad", "a"]
    assert len(rates) == 5


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, None, 1), (1, "", "s", 2), (None, "a fine text", "s", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, host string, keep int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = train_quality_model(documents, labels)
    got = judge_documents(documents, model, F.col("host"), F.lit(None))
    assert got.columns == ["doc_id", "text", "host", "evidence", "site_rate", "bad_probability", "keep"]
    assert [r.keep for r in got.collect()] == [True] * 3
    assert judge_documents(documents.limit(0), model, F.col("host"), F.lit(None)).collect() == []
