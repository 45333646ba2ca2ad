"""Tables stored on the way to a result go, the result stays."""

import os

from ledgerlens.llm.storage import settled, stored


def test_only_the_result_is_left(spark):
    before = stored(spark.range(3), "before")
    seen = []

    def build():
        inner = settled(spark, lambda: stored(before, "inner").where("id > 0"), "inner-result")
        seen.extend([inner, stored(inner, "way")])
        return seen[1].where("id > 1")

    result = settled(spark, build, "result")
    folder = lambda df: df.inputFiles()[0].removeprefix("file://") if df.inputFiles() else ""
    assert [r.id for r in result.collect()] == [2] and before.count() == 3
    assert not any(os.path.exists(folder(df)) for df in seen)
