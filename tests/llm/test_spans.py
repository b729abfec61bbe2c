"""Places of regular-expression matches, and the base forms found with them, against plain Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fourfold.llm import spans


@pytest.mark.parametrize("pattern", ["[0-9]+", "a", "[^ ]+ "])
def test_matches_equal_those_of_python(spark, pattern):
    texts = ["", "none", "7", "é 1 🎉 22 a", "a" * spans.RUN, "a" * (spans.RUN + 1), " é ".join(map(str, range(2500)))]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    got = {r["text"]: [tuple(m) for m in r["m"]] for r in rows.select("text", spans.matches(F.col("text"), pattern).alias("m")).collect()}
    assert got == {t: [(m.start(), m.end(), m.group()) for m in re.finditer(pattern, t)] for t in texts} | {None: []}
