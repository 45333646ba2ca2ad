"""Delete runs of lines that already stood earlier in the corpus, with DataFrame functions only.

A run is a fixed number of lines, or fewer that hold many words: a paragraph
on one line counts, a short line that many texts share does not. Winnowing
picks the lines to compare: of the line hashes of every run the smallest is a
fingerprint. Two places with the same run pick the same one, so a shared run is
never missed, while of short lines only about half are sent. Fingerprints found at
one place only end there. The others are extended both ways by the line hashes that
travel with them, and of each run that several places share the earliest stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

# White space as Python's str.strip() knows it.
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# Some scripts put no spaces between words; there, two or five characters count as one.
_TWO, _FIVE = r"぀-ヿ㐀-䶿一-鿿豈-﫿\x{20000}-\x{3ffff}", r"฀-໿က-႟ក-៿"
_WORD = rf"[^\s 　{_TWO}{_FIVE}]++|[{_TWO}]{{1,2}}+|[{_FIVE}]{{1,5}}+"


def remove_repeated_lines(
    documents: DataFrame, run: int = 3, id_column: str = "doc_id", text_column: str = "text", words: int = 50
) -> DataFrame:
    """The rows of ``documents`` with later copies of repeated line runs cut from the text.

    A line is cut if it lies in ``run`` consecutive lines, or in fewer that have
    at least ``words`` words together, that also stand
    earlier: in a document with a smaller id, or before in the same document.
    ``run`` lines need as many words, so blank lines and closing braces of program code stay.
    Lines are compared without white space around them; those that stay keep theirs. Runs are
    judged on the input, so overlapping copies all go.

    All columns are kept and ``n_lines`` and ``n_removed`` are added (columns
    of these names are replaced). A null text has no lines and stays null. Null ids
    come first; among equal ids, one row counts as the earlier, the same for all its runs.
    """
    own = [name for name in documents.columns if name not in ("n_lines", "n_removed")]
    # The stored row numbers name the same rows in every later step.
    rows = stored(
        documents.select(F.struct(*own).alias("document"), F.monotonically_increasing_id().alias("row")), "lines"
    )
    text = F.col("document")[text_column].cast("string")
    lines = F.split(text, "\n", -1)
    bare = rows.where(text.isNotNull()).select(
        F.struct(F.col("document")[id_column].alias("id"), "row").alias("place"),
        F.transform(lines, lambda line: F.btrim(line, F.lit(_SPACE))).alias("bare"),
    )
    hashed = bare.select(
        "place",
        F.transform("bare", lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(
            "bare", lambda line: F.when(line.rlike(r"[\p{L}\p{N}]"), F.least(_n_words(line), F.lit(words))).otherwise(0)
        ).alias("words"),
    )

    # The smallest hash of every run, with the lines that any run around it can hold.
    smallest = F.transform(
        _runs(run, words),
        lambda x: x["start"] + F.array_position(_part(x), F.array_min(_part(x))).cast("int") - 1,
    )
    first = F.greatest(F.lit(1), F.col("at") - run + 1)
    fingerprints = hashed.select("place", "lines", "words", F.explode(F.array_distinct(smallest)).alias("at")).select(
        "place",
        "at",
        first.alias("first"),
        F.element_at("lines", F.col("at")).alias("fingerprint"),
        F.slice("lines", first, F.col("at") + run - first).alias("lines"),
        F.slice("words", first, F.col("at") + run - first).alias("words"),
    )
    fingerprints = stored(fingerprints, "line-fingerprints")
    shared = fingerprints.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    own_place = F.col("at") - F.col("first") + 1
    around = F.filter(_runs(run, words), lambda x: (x["start"] <= own_place) & (x["start"] + x["size"] > own_place))
    extended = fingerprints.join(shared, "fingerprint", "left_semi").select(
        "place",
        F.explode(
            F.transform(around, lambda x: F.struct((F.col("first") + x["start"] - 1).alias("start"), _part(x).alias("lines")))
        ).alias("window"),
    )
    windows = stored(
        extended.select("place", F.col("window.start").alias("start"), F.col("window.lines").alias("lines")).distinct(),
        "line-runs",
    )
    earliest = windows.groupBy("lines").agg(F.min(F.struct("place", "start")).alias("kept"), F.count("*").alias("n"))
    later = windows.join(earliest.where("n > 1"), "lines").where(F.struct("place", "start") != F.col("kept"))
    cut = F.sequence("start", F.col("start") + F.size("lines") - 1)
    cuts = later.groupBy(F.col("place.row").alias("row")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(cut)))).alias("cuts")
    )

    # What stays lies between one cut line and the next.
    begins = F.concat(F.array(F.lit(1)), F.transform("cuts", lambda at: at + 1))
    ends = F.concat("cuts", F.array(F.size("lines") + 1))
    between = F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("begin"), F.greatest(b - a, F.lit(0)).alias("size")))
    left = F.flatten(F.transform(between, lambda x: F.slice("lines", F.least(x["begin"], F.size("lines") + 1), x["size"])))
    result = rows.join(cuts, "row", "left").withColumn("lines", lines)
    result = result.withColumn("left", F.when(F.col("cuts").isNotNull(), left).otherwise(F.col("lines")))
    return result.select(
        *[
            F.when(F.col("cuts").isNull(), text).otherwise(F.array_join("left", "\n")).alias(name)
            if name == text_column
            else F.col("document")[name].alias(name)
            for name in own
        ],
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("n_removed"),
    )


def _n_words(line: Column) -> Column:
    # Characters of scripts without spaces take three bytes or more; other lines are counted the faster way.
    many_bytes = F.octet_length(line) > F.length(line) * 1.25
    spaced = F.size(F.array_remove(F.split(line, r"[\s\u00a0]+"), ""))
    return F.when(many_bytes, F.regexp_count(line, F.lit(_WORD))).otherwise(spaced)


def _runs(run: int, words: int) -> Column:
    """Start and size of all runs in the columns ``lines`` and ``words``: of ``run`` lines, or of fewer with enough words."""

    def counts(start: Column, size: Column) -> Column:
        total = F.aggregate(F.slice("words", start, size), F.lit(0), lambda a, b: a + b)
        return (start + size - 1 <= F.size("lines")) & (total >= F.when(size == run, run).otherwise(words))

    def at(start: Column) -> Column:
        sizes = F.filter(F.sequence(F.lit(1), F.lit(run)), lambda size: counts(start, size))
        return F.transform(sizes, lambda size: F.struct(start.alias("start"), size.alias("size")))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.size("lines")), at))


def _part(run: Column) -> Column:
    return F.slice("lines", run["start"], run["size"])
