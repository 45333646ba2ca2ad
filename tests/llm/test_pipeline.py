"""The pipeline's decisions take effect, stage by stage."""

import corpus_pipeline
from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_filter_and_keep_the_columns(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_medium}/labels.parquet").collect()}
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    left = docs
    for name, stage in STAGES[:-1]:
        before, left = left, stage(spark, left, sf_medium).cache()
        assert left.schema.simpleString() == docs.schema.simpleString()
        assert 0 < left.count() < before.count(), name
        assert left.where("n_chars != length(text)").count() == 0
        if name == "quality classifier":
            good = {i for i, r in labels.items() if r.quality == 1 and r.toxic == 0}
            assert len(good - ids(left)) <= 0.02 * len(good)
            assert len(ids(left) & (labels.keys() - good)) <= 0.1 * (len(labels) - len(good))
    tokens = run(spark, sf_medium)
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids"]
    assert ids(tokens) == ids(left)


def test_odd_rows_pass_every_stage(spark, sf_small):
    rows = [(1, None, None, None, None), (None, "", "en", "a", 0), (2, "one line", "en", None, 8), (2, "one line", "en", None, 8)]
    for table in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)):
        docs = table
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf_small)
        assert docs.count() <= table.count()


def test_near_copies_leave_no_fragments(spark, scratch):
    """Two copies of one text differ in a word each; line dedup alone would leave the lines around it."""
    lines = [" ".join(f"word{n}x{i}" for i in range(60)) + "." for n in range(6)]
    other = [lines[0].replace("word0x30", "changed"), *lines[1:]]
    alone = " ".join(f"single{i}" for i in range(90))
    rows = [(1, "\n".join(lines), "en", "a", 0), (2, "\n".join(other), "en", "a", 0), (3, alone, "en", "a", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in STAGES:
        if name in ("line dedup", "n-gram Jaccard join"):
            docs = stage(spark, docs, scratch)
    assert {r.doc_id: r.text for r in docs.collect()} == {1: rows[0][1], 3: alone}
