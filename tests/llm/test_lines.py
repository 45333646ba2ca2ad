"""Line-run removal against a plain search."""

import random

from ledgerlens.llm.lines import remove_repeated_lines
from ledgerlens.llm.queries import line_dedup


def expected(docs, run, words=50):
    """``docs`` in the order that counts as earlier."""
    seen, cut = set(), {}
    lines = [(None if text is None else text.split("\n")) for _, text in docs]
    for d, own in enumerate(lines):
        bare = [x.strip() for x in own or []]
        for i in range(len(bare)):
            for end in range(i + 1, min(i + run, len(bare)) + 1):
                key = tuple(bare[i:end])
                said = sum(len(x.split()) for x in key if any(c.isalnum() for c in x))
                if said < (run if len(key) == run else words):
                    continue
                if key in seen:
                    cut.setdefault(d, set()).update(range(i, end))
                seen.add(key)
    out = []
    for d, (doc_id, text) in enumerate(docs):
        own, gone = lines[d] or [], cut.get(d, set())
        kept = None if text is None else "\n".join(x for i, x in enumerate(own) if i not in gone)
        out.append((doc_id, kept, len(own), len(gone)))
    return sorted(out, key=repr)


def test_matches_a_plain_search(spark):
    rng = random.Random(2)
    for run in (1, 2, 3):
        docs = [(None, "a\nb\nc"), (-1, "")]
        docs += [(i, "\n".join(rng.choice("abcdef") * rng.choice([1, 1, 2]) for _ in range(rng.randint(1, 12)))) for i in range(80)]
        docs += [(90, None), (91, "a \n b\nc"), (92, "q\n" * 40), (93, "z" * 9000 + "\n" + "a\nb\nc"), (94, "same\nrow\nhere"), (94, "same\nrow\nhere")]
        frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "7 AS row", "8 AS n_lines")
        got = remove_repeated_lines(frame.repartition(4), run)
        assert got.columns == ["doc_id", "text", "row", "n_lines", "n_removed"]
        assert sorted(map(tuple, got.drop("row").collect()), key=repr) == expected(docs, run)


def test_few_lines_with_many_words_are_a_run(spark):
    rng = random.Random(3)
    lines = [" ".join([c] * n) for c in "abc" for n in (1, 2, 3, 4, 6)]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 7)))) for i in range(150)]
    for run in (2, 3, 4):
        got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), run, words=6)
        assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, run, words=6)


def test_long_lines_go_and_short_ones_stay(spark):
    long, half, chinese = "word " * 50, "half " * 25, "\u6c34\u706b" * 50
    docs = [(1, f"{long}\nshort\nend"), (2, f"new\n{long}"), (3, "short"), (4, f"{half}\n{half}x"), (5, f"{half}\n{half}x\nnew")]
    docs += [(6, half), (7, chinese), (8, f"{chinese}\nnew"), (9, f"{long}\nshort\nother")]
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    changed = {r.doc_id: r.text for r in got if r.n_removed}
    assert changed == {2: "new", 5: "new", 8: "new", 9: "other"}


def test_program_code_keeps_braces_and_blank_lines(spark):
    first = "int one() {\n  if (x) {\n    return 1;\n  }\n}\n\n\n\nint two() {\n  return 2;\n}\n}\n}"
    second = "int three() {\n  while (y) {\n    y--;\n  }\n}\n\n\n\nint four() {\n  return 2;\n}\n}\n}"
    got = remove_repeated_lines(spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: first, 2: second}


def test_white_space_around_lines_does_not_matter(spark):
    docs = [(1, "a\nb\nc"), (2, "\ta\r\n\u00a0b\t\r\nc \r\n\td\r")]
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: "a\nb\nc", 2: "\td\r"}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_job_on_the_sample_tables(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()]
    got = line_dedup(spark, sf_small).select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs, 3)
    assert any(r.n_removed for r in got)
