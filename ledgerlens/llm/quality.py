"""Decide which documents are unfit for training, from their text and from where they come from.

A logistic model judges each text by the shape of its words and by words that
mark toxic documents. Hierarchical empirical Bayes then adds what is known
of the document's site: the rate of bad documents of each path is shrunk
toward its host's rate, and that toward the rate of all documents. The fewer
documents a path or host has, the less its own rate counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, find_words, gathered, run_hashes

_PIECE_BYTES = 8 << 20
# Documents that a rate counts as worth before its own, at least and at most.
_LEAST_STRENGTH, _MOST_STRENGTH = 20.0, 1e6


@dataclass(frozen=True)
class QualityModel:
    """``toxic`` are sorted hashes of words; ``weights`` belong to ``_features`` of a text, the last being the constant."""

    toxic: np.ndarray
    weights: np.ndarray


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_column: str = "doc_id", text_column: str = "text"
) -> QualityModel:
    """Fit the text model on labelled documents.

    ``labels`` has the id, ``quality`` (0 is bad) and ``toxic`` (1 is bad).
    About ``max_rows`` documents are used, chosen by their ids' hashes. Near copies
    count once, so that a widely copied text does not teach its own words.
    Without both good and bad examples, every text is judged good.
    """
    known = labels.where(F.col(id_column).isNotNull()).dropDuplicates([id_column])
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000))
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    bad = toxic | F.coalesce(F.col("quality") == 0, F.lit(False))
    marked = known.select(F.col(id_column).alias("id"), toxic.alias("toxic"), bad.alias("bad"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = texts.join(marked, "id").mapInArrow(_described, "copy long, toxic boolean, bad boolean, words array<long>, shape array<double>")
    sample = sample.groupBy("copy").agg(F.first(F.struct("toxic", "bad", "words", "shape")).alias("x")).select("x.*")
    sample = sample.persist()
    try:
        totals = sample.agg(F.count("*"), F.coalesce(F.count_if("toxic"), F.lit(0)), F.coalesce(F.count_if("bad"), F.lit(0))).first()
        n, n_toxic, n_bad = totals
        if not 0 < n_bad < n:
            return QualityModel(np.zeros(0, np.uint64), np.append(np.zeros(_N_SHAPES + 2), -10.0))
        words = sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
        counts = words.agg(F.count("*").alias("n"), F.count_if("toxic").alias("hits"))
        # How much likelier the toxic share among a word's documents makes it than chance does.
        rate, own = F.lit(max(n_toxic, 1) / n), F.col("hits") / F.col("n")
        gain = F.col("hits") * F.log(own / rate)
        rest = F.col("n") - F.col("hits")
        gain = 2 * (gain + F.when(rest > 0, rest * F.log((1 - own) / (1 - rate))).otherwise(0))
        # The more words there are, the more of them look telling by chance.
        least = 1.3 * np.log(max(2, counts.count()))
        telling = counts.where((F.col("hits") >= 3) & (own > 0.5)).withColumn("gain", gain).where(F.col("gain") > float(least))
        best = [r.word for r in telling.orderBy(F.desc("gain"), "word").limit(1000).collect()]
        lexicon = np.sort(np.array(best, np.int64).view(np.uint64))
        known_words = F.array(*[F.lit(word) for word in best]).cast("array<long>")
        rows = sample.select("bad", F.size(F.array_intersect("words", known_words)).alias("hits"), "shape").toArrow()
    finally:
        sample.unpersist()
    features = _features(np.array(rows.column("shape").to_pylist()), rows.column("hits").to_numpy())
    return QualityModel(lexicon, _fit(features, rows.column("bad").to_numpy().astype(float)))


def judge_documents(
    documents: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add what the text and its site say about each document.

    ``host`` and ``path`` are expressions over ``documents``; nulls form a host
    or path of their own. All columns are kept, and these are added (replacing columns of the
    same names): ``evidence``, the log-odds that the text is bad;
    ``site_rate``, the shrunk share of bad documents of its path;
    ``bad_probability``, from both; and ``keep``, whether that is below one half.
    A null or empty text has no words and is judged by its shape like any other.
    """
    added = ("evidence", "site_rate", "bad_probability", "keep")
    own = [c for c in documents.columns if c not in added]
    rows = documents.select(
        F.struct(*own).alias("document"),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        F.col(text_column).cast("string").alias("text"),
    )
    judged = rows.mapInArrow(
        _judge(model), T.StructType([*rows.drop("text").schema.fields, T.StructField("evidence", T.DoubleType())])
    )
    light = rows.withColumn("document", F.lit(0)).mapInArrow(_judge(model), "document int, host string, path string, evidence double")
    rates = site_rates(light.select("host", "path", (1 / (1 + F.exp(-F.col("evidence")))).alias("bad")))
    rates = rates.withColumnsRenamed({"host": "rated_host", "path": "rated_path"})
    same_site = F.col("host").eqNullSafe(F.col("rated_host")) & F.col("path").eqNullSafe(F.col("rated_path"))
    log_odds = lambda rate: F.log(rate / (1 - rate))
    posterior = F.col("evidence") + log_odds(F.col("site_rate")) - log_odds(F.col("all_rate"))
    return (
        judged.join(rates, same_site, "left")
        .withColumn("bad_probability", 1 / (1 + F.exp(-posterior)))
        .select("document.*", "evidence", "site_rate", "bad_probability", (F.col("bad_probability") < 0.5).alias("keep"))
    )


def site_rates(judged: DataFrame) -> DataFrame:
    """The shrunk share of bad documents by host and path, from ``host``, ``path`` and ``bad`` (0 to 1).

    Returns ``host``, ``path``, ``site_rate`` and ``all_rate``. How strongly
    rates are shrunk follows from how much those of large groups differ.
    """
    paths = stored(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")), "site-counts")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    totals = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_bad").alias("bad")).first()
    everywhere = ((totals.bad or 0) + 1) / ((totals.n or 0) + 2)
    strength = lambda table, n, bad: _strength(table, n, bad, everywhere)
    host_strength, path_strength = strength(hosts, "host_n", "host_bad"), strength(paths, "n", "bad")
    host_rate = (F.col("host_bad") + host_strength * everywhere) / (F.col("host_n") + host_strength)
    known = hosts.select(F.col("host").alias("known_host"), host_rate.alias("host_rate"))
    return paths.join(known, F.col("host").eqNullSafe(F.col("known_host"))).select(
        "host",
        "path",
        ((F.col("bad") + path_strength * F.col("host_rate")) / (F.col("n") + path_strength)).alias("site_rate"),
        F.lit(everywhere).alias("all_rate"),
    )


def _strength(groups: DataFrame, n: str, bad: str, rate: float) -> float:
    """How many documents the common rate is worth: the variance within groups over that between them."""
    apart = F.sum(F.col(n) * F.pow(F.col(bad) / F.col(n) - rate, 2))
    row = groups.agg(apart.alias("apart"), F.count("*").alias("groups"), F.sum(n).alias("n")).first()
    if not row.n or row.groups < 2:
        return _MOST_STRENGTH
    within = rate * (1 - rate)
    between = max(0.0, (row.apart - row.groups * within) / row.n)
    return float(np.clip(within / between if between else _MOST_STRENGTH, _LEAST_STRENGTH, _MOST_STRENGTH))


_N_SHAPES = 8


def _shapes(texts: pa.Array) -> np.ndarray:
    """Shares of a text's words or characters that prose has few of, and its length."""
    words = find_words(texts, WHITE_SPACE)
    n = len(words.counts)
    out = np.zeros((n, _N_SHAPES))
    if len(words.starts):
        data, last = words.data, words.data[words.ends - 1]
        plain = np.ones(256, bool)
        plain[list(NOT_ALPHANUMERIC)] = False
        plain[0x41:0x5B] = True
        capital = (data >= 0x41) & (data < 0x5B)
        hashes, owner = words.hashes(), words.text_of_word()
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        marks = ~plain[last] & ~plain[data[np.maximum(words.ends - 2, words.starts)]]
        bare = np.add.reduceat(plain[data], words.starts) == 0 if len(data) else again
        upper = capital[words.starts] & capital[np.minimum(words.starts + 1, words.ends - 1)] & (words.ends - words.starts > 1)
        distinct = _once_each(owner, hashes)
        total = np.maximum(words.counts, 1)
        for i, flag in enumerate((marks, bare, upper, again)):
            out[:, i] = np.bincount(owner, flag, n) / total
        out[:, 4] = 1 - np.bincount(distinct, minlength=n) / total
        out[:, 5] = np.bincount(owner, words.ends - words.starts, n) / total / 20
        out[:, 6] = np.bincount(owner, (last >= 0x30) & (last < 0x3A), n) / total
    out[:, 7] = np.log1p(words.counts) / 10
    return out


def _once_each(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The texts that the words belong to, each word counted once for a text."""
    mixed = (hashes ^ owner.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + owner.astype(np.uint64)
    return owner[np.unique(mixed, return_index=True)[1]]


def _features(shapes: np.ndarray, toxic_words: np.ndarray) -> np.ndarray:
    """Roots tell small shares apart from none."""
    return np.column_stack([np.sqrt(shapes), np.minimum(toxic_words, 3), toxic_words > 0, np.ones(len(shapes))])


def _fit(features: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Weights of a logistic model by Newton's method, with a small penalty."""
    weights = np.zeros(features.shape[1])
    penalty = np.full(len(weights), 0.1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - bad) + penalty * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts as distinct word hashes and shapes; ``copy`` is alike for near copies."""
    for batch in gathered(batches, "text", _PIECE_BYTES):
        words = find_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        own = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        copy = [run_hashes(x, min(8, len(x))).min() if len(x) else np.uint64(0) for x in own]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.array(copy, np.uint64).view(np.int64)),
                batch.column("toxic"),
                batch.column("bad"),
                pa.array([np.unique(x).view(np.int64) for x in own], pa.list_(pa.int64())),
                pa.array(list(_shapes(batch.column("text"))), pa.list_(pa.float64())),
            ],
            names=["copy", "toxic", "bad", "words", "shape"],
        )


def _judge(model: QualityModel):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "text", _PIECE_BYTES):
            words = find_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            toxic = np.isin(hashes, model.toxic)
            found = _once_each(words.text_of_word()[toxic], hashes[toxic])
            hits = np.bincount(found, minlength=batch.num_rows)
            evidence = _features(_shapes(batch.column("text")), hits) @ model.weights
            columns = [batch.column(c) for c in ("document", "host", "path")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(evidence)], names=["document", "host", "path", "evidence"])

    return judge
