"""Secrets in texts: known forms, and strings that look random.

Random strings are found by a battery of tests on runs of key-like characters:
chi-squared uniformity over the alphabet of the encoding the string seems to use,
the number of runs above and below the middle of that alphabet, and serial
correlation.  Strings that a test shows not to be random are dismissed; the
Benjamini-Hochberg threshold over the whole corpus bounds the share of truly
random strings among those dismissed, with more of the allowance for longer
strings, on which the tests have more power.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.llm.spans import MATCHES, count_kind, labelled, listed, matches, redact
from fourfold.session import work_dir
from fourfold.sources.tables import read_table

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex")
# Runs of key characters that are long enough to test.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
FALSE_DISMISSALS = 0.05
BINS_PER_DECADE = 50
LOWEST = 40


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, by a logistic form that is right to 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(300.0))))


def _alphabet(value: Column) -> Column:
    """The smallest alphabet that holds the whole value, without base64 padding."""
    choice = F.lit(ALPHABETS["base64"] + "-_")
    for alphabet in sorted(ALPHABETS.values(), key=len, reverse=True):
        choice = F.when(value.rlike("^[" + alphabet.replace("-", r"\-") + "]+$"), F.lit(alphabet)).otherwise(choice)
    return choice


def randomness(strings: DataFrame, value: str = "value") -> DataFrame:
    """Add ``p_random``, the p-value of a string under random draws from its alphabet:
    three times the smallest of the three tests' p-values, at most 1."""
    body = F.regexp_replace(value, "=+$", "")
    mean = (F.col("_k") - 1) / 2
    spread = (F.col("_k") * F.col("_k") - 1) / 12
    counts = F.transform(F.array_distinct("_x"), lambda c: F.size(F.filter("_x", lambda x: x == c)).cast("double"))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    pairs = F.zip_with(F.slice("_x", F.lit(1), F.greatest(F.col("_n") - 1, F.lit(0)).cast("int")),
                       F.slice("_x", F.lit(2), F.greatest(F.col("_n") - 1, F.lit(0)).cast("int")),
                       lambda a, b: F.struct(((a - mean) * (b - mean)).alias("product"),
                                             ((a > mean) != (b > mean)).alias("turn")))
    high = F.size(F.filter("_x", lambda x: x > mean)).cast("double")
    low = F.col("_n") - high
    runs_mean = 1 + 2 * high * low / F.col("_n")
    runs_var = (runs_mean - 1) * (runs_mean - 2) / F.greatest(F.col("_n") - 1, F.lit(1.0))
    runs = 1 + F.size(F.filter("_pairs", lambda p: p["turn"]))
    products = F.aggregate("_pairs", F.lit(0.0), lambda total, p: total + p["product"])
    uniform_z = ((F.col("_k") * squares / F.col("_n") - F.col("_n") - (F.col("_k") - 1))
                 / F.sqrt(2 * (F.col("_k") - 1) * F.greatest(F.col("_n") - 1, F.lit(1.0)) / F.col("_n")))
    runs_z = F.when(runs_var > 0, F.abs(runs - runs_mean) / F.sqrt(runs_var)).otherwise(F.lit(8.0))
    serial_z = F.abs(products) / (spread * F.sqrt(F.greatest(F.col("_n") - 1, F.lit(1.0))))
    return (strings
            .withColumn("_alphabet", _alphabet(body))
            .withColumn("_k", F.length("_alphabet").cast("double"))
            .withColumn("_x", F.transform(F.split(body, ""), lambda c: (F.instr(F.col("_alphabet"), c) - 1).cast("double")))
            .withColumn("_n", F.size("_x").cast("double"))
            .withColumn("_pairs", pairs)
            .withColumn("p_random", F.least(F.lit(1.0), 3 * F.least(
                _upper_tail(uniform_z), 2 * _upper_tail(runs_z), 2 * _upper_tail(serial_z))))
            .drop("_alphabet", "_k", "_x", "_n", "_pairs"))


def _weighted_log_p(p: Column, length: Column) -> Column:
    """-log10 of the p-value over a weight that grows with the string's length."""
    return -F.log10(F.greatest(p, F.lit(10.0 ** -LOWEST))) + F.log10(length / F.lit(32.0)) / 2


def dismissal_threshold(tested: DataFrame, rate: float = FALSE_DISMISSALS) -> float:
    """The least -log10 p at which strings are dismissed as not random.

    Benjamini-Hochberg over all tested strings, on a histogram of at most
    BINS_PER_DECADE * (LOWEST + 4) bins; infinite if none can be dismissed.
    """
    level = F.floor(_weighted_log_p(F.col("p_random"), F.length("value")) * BINS_PER_DECADE)
    bins = sorted(((r["level"], r["n"]) for r in tested.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    total, passed, found = sum(n for _, n in bins), 0, math.inf
    for level_, n in bins:
        passed += n
        if 10.0 ** (-level_ / BINS_PER_DECADE) * total <= rate * passed:
            found = level_ / BINS_PER_DECADE
    return found


def find_secrets(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``spans``, both
    ``array<struct<start, rank, end, kind, value>>`` in order of start.

    ``base`` has password assignments with a value of 8 or more characters, access
    keys and long hex strings.  ``spans`` adds, as kind ``random``, strings of 20
    or more key characters with letters and digits that pass the randomness tests
    and touch no base span.  Matches are written to ``path`` once, so texts are
    scanned once.  Null and empty texts have no spans; repeated rows give repeated
    results; documents without an id are searched too; other columns are ignored.
    """
    spark, text = docs.sparkSession, F.col("text")
    assigned = F.filter(matches(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 8)
    base = F.array_sort(F.concat(labelled("assign", 0, assigned), labelled("access", 1, matches(text, ACCESS)),
                                 labelled("hex", 2, matches(text, HEX))))
    mixed = F.filter(matches(text, CANDIDATE), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), base.alias("base"), mixed.alias("candidates"))
     .withColumn("candidates", F.filter("candidates", lambda c: ~F.exists(
         "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))))
     .withColumn("row", F.monotonically_increasing_id())
     .write.parquet(path))
    found = spark.read.parquet(path)
    tested = randomness(found.select("row", F.explode("candidates").alias("c")).select("row", "c.*"))
    tested.write.parquet(path + "-tested")
    tested = spark.read.parquet(path + "-tested")
    limit = dismissal_threshold(tested)
    random = (tested.where(_weighted_log_p(F.col("p_random"), F.length("value")) < limit)
              .groupBy("row").agg(F.collect_list(F.struct("start", "end", "value")).cast(MATCHES).alias("random")))
    added = labelled("random", 3, F.coalesce("random", F.array().cast(MATCHES)))
    return (found.join(random, "row", "left")
            .select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans")))


def redact_secrets(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every span of ``found`` replaced by its kind in brackets."""
    spans = found.groupBy("doc_id").agg(F.first("spans").alias("_spans"))
    return (docs.join(spans, "doc_id", "left")
            .withColumn("text", F.when(F.size("_spans") > 0, redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
            .drop("_spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in the whole documents table."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), work_dir(spark, "secrets") + "/matches")
    return found.select("doc_id", *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
