"""One job for each corpus operator: ``(spark, data_dir)`` in, a DataFrame out.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars)
and the other tables that a job names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import decode, encode, read_ranks
from ledgerlens.llm.html_text import extract_text, train_node_model
from ledgerlens.llm.lines import remove_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.phrase_index import contamination
from ledgerlens.llm.quality import judge_documents, train_quality_model
from ledgerlens.llm.substrings import remove_repeated_passages
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.top_k import exact_top_k
from ledgerlens.llm.vector_duplicates import near_duplicate_vectors
from ledgerlens.sources.tables import read_table


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten or more words of a benchmark item, and of which items."""
    report = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that also occur elsewhere."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without runs of three lines or 50 words that already stood in an earlier document."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is over a context of 2,048 tokens."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def exact_top_k_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def vector_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors of ``embeddings`` are close to each one, and which one stays of all that are linked."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def byte_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by a byte-level BPE vocabulary and decode it again, as digests."""
    ranks = read_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    decoded = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and with how many documents it shares 80 % of its 5-grams."""
    joined = near_duplicates(read_table(spark, data_dir, "documents"))
    return joined.select("document.doc_id", "class_id", "n_links")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is fit for training, by its text and by its source and language."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    judged = judge_documents(documents, model, host=F.col("source"), path=F.col("lang"))
    return judged.select("doc_id", "source", "evidence", "site_rate", "bad_probability", "keep")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page in ``pages``, without menus, adverts and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_text(pages, train_node_model(pages, documents=read_table(spark, data_dir, "documents")))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
