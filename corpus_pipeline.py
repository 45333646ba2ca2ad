"""Prepare a corpus for training: judge, clean, deduplicate, decontaminate and tokenize documents.

``documents.parquet`` has doc_id, text, lang, source and n_chars. Each stage takes
``(spark, docs, data_dir)`` and returns the documents that stay, with the same
columns; the last returns their tokens.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import decode, encode, read_ranks
from ledgerlens.llm.lines import remove_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.phrase_index import contamination
from ledgerlens.llm.quality import judge_documents, train_quality_model
from ledgerlens.llm.storage import settled, stored
from ledgerlens.sources.tables import read_table


def drop_bad_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents and those of low quality."""
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    judged = judge_documents(docs, model, host=F.col("source"), path=F.col("lang"))
    return judged.where("keep").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that stand in an earlier document; one of which nothing is left goes."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    The stage before may have cut a near copy down to the lines in which it
    differs. So documents are first compared as they were given, and those that stay as they are now.
    """
    ids = docs.select("doc_id").distinct()
    given = read_table(spark, data_dir, "documents").select("doc_id", "text").join(ids, "doc_id", "left_semi")
    later = lambda: near_duplicates(given).where("document.doc_id != class_id").select("document.doc_id").distinct()
    copies = settled(spark, later, "copies-as-given")
    return near_duplicates(docs.join(copies, "doc_id", "left_anti").select(docs.columns)).where("is_first").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat ten or more words of a benchmark item."""
    report = contamination(docs, read_table(spark, data_dir, "benchmark"))
    leaks = report.where("contaminated").select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document; those that don't decode to the document's text are an error."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    marked = docs.withColumn("doc_id", F.struct("doc_id", F.sha2("text", 256).alias("digest")))
    # Stored in between, so that no task keeps an encoder and a decoder in memory at once.
    encoded = decode(stored(encode(marked, ranks), "token-ids"), ranks)
    same = F.sha2("decoded", 256) == F.coalesce("doc_id.digest", F.sha2(F.lit(""), 256))
    checked = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("tokens do not decode to the text")))
    return encoded.select("doc_id.doc_id", "n_tokens", checked.alias("token_ids"))


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
