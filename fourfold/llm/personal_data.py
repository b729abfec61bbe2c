"""Personal data in texts, and words that give its owner away.

Addresses and numbers are found by their form.  A word in a document that holds
one of them is judged by the information it gives away: with the corpus's counts, the pointwise mutual
information of the word and the personal value, as a share of the information the
value itself carries.  Words over the upper threshold are to be removed, words
over the lower one to be generalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.llm.spans import count_kind, labelled, listed, matches, redact
from fourfold.session import work_dir
from fourfold.sources.tables import read_table

# A match may start only where a run of its characters starts or the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

WORD = r"[\p{L}\p{N}]{3,}"
NOT_WORD = r"[^\p{L}\p{N}]+"
MIN_DOCUMENTS = 2
REMOVE = 0.9
GENERALISE = 0.75


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    def worth(d: Column, i: Column) -> Column:
        twice = d.cast("int") * 2
        return F.when(i % 2 == 0, d.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def personal_spans(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers, by kind and then start."""
    small = F.filter(matches(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), lambda p: F.length(
        F.regexp_replace(p, "^0+(?=.)", "")) <= 3) & F.forall(F.split(s["value"], r"\."), lambda p: F.right(
            p, F.lit(4)).cast("int") <= 255))
    cards = F.filter(matches(text, CARD), lambda s: F.length(_digits(s["value"])).between(16, 19) & passes_luhn(_digits(s["value"])))
    phones = F.filter(matches(text, PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15))
    return F.concat(labelled("email", 0, matches(text, EMAIL)), labelled("ip", 1, small),
                    labelled("card", 2, cards), labelled("phone", 3, phones))


def revealing_words(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``(value, word, disclosure)`` for words that share MIN_DOCUMENTS documents or more
    with a personal value.

    ``near`` has ``(row, value, word)`` for the words of each document that holds a value.  ``disclosure`` is PMI(value, word) over
    the value's own information: 1 if the word occurs only with the value.  The
    word counts cover every document.
    """
    total = docs.count()
    held = near.select("row", "value").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    both = (near.distinct().groupBy("value", "word").agg(F.count(F.lit(1)).alias("n_both"))
            .where(F.col("n_both") >= MIN_DOCUMENTS))
    words = (docs.select(F.explode_outer(F.array_distinct(F.split(F.lower("text"), NOT_WORD))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n_word")))
    shared = F.log(F.lit(float(max(total, 1))) * F.col("n_both") / (F.col("n_value") * F.col("n_word")))
    own = F.log(F.lit(float(max(total, 1))) / F.col("n_value"))
    return (both.join(words, "word").join(held, "value")
            .select("value", "word", F.when(own > 0, shared / own).otherwise(F.lit(0.0)).alias("disclosure")))


def find_personal_data(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``spans``, both
    ``array<struct<start, rank, end, kind, value>>`` by kind and then start.

    ``base`` has emails, IP addresses, card and phone numbers.  ``spans`` adds
    words that give them away, wherever they stand in a document with the value, as
    kind ``remove`` or ``generalise``.  Matches are written to ``path`` once.  Null and empty texts have no spans;
    repeated rows give repeated results and count as documents; other columns are
    ignored.
    """
    spark, text = docs.sparkSession, F.col("text")

    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text,
                 personal_spans(text).alias("base"))
     .select("row", "doc_id", "base", F.when(F.size("base") > 0, text).alias("text"))
     .write.parquet(path + "/matches"))
    found = spark.read.parquet(path + "/matches")
    values = found.select("row", F.explode(F.array_distinct(F.transform("base", lambda s: s["value"]))).alias("value"))
    # A value in fewer documents shares too few with any word.
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
    values.join(common.select("value"), "value").write.parquet(path + "/values")
    values = spark.read.parquet(path + "/values")
    (found.join(values.select("row").distinct(), "row", "left_semi")
     .select("row", "base", F.explode_outer(matches(text, WORD)).alias("w"))
     .where(~F.exists("base", lambda b: (b["start"] < F.col("w.end")) & (F.col("w.start") < b["end"])))
     .select("row", F.lower("w.value").alias("word"), "w.start", "w.end", F.col("w.value").alias("written"))
     .write.parquet(path + "/words"))
    near = spark.read.parquet(path + "/words").join(values, "row")
    telling = revealing_words(docs, near.select("row", "value", "word")).where(F.col("disclosure") >= GENERALISE)
    added = (near.join(telling, ["value", "word"])
             .groupBy("row", "start", "end", "written").agg(F.max("disclosure").alias("disclosure"))
             .withColumn("remove", F.col("disclosure") >= REMOVE)
             .groupBy("row").agg(F.collect_list(F.struct(
                 "start", F.when(F.col("remove"), 4).otherwise(5).alias("rank"), "end",
                 F.when(F.col("remove"), "remove").otherwise("generalise").alias("kind"),
                 F.col("written").alias("value"))).alias("added")))
    by_kind = F.array_sort("added", lambda a, b: F.when(a["rank"] != b["rank"], a["rank"] - b["rank"]).otherwise(a["start"] - b["start"]))
    return (found.drop("text").join(added, "row", "left")
            .select("doc_id", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", by_kind)).alias("spans")))


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every span of ``found`` replaced by its kind in brackets."""
    spans = found.groupBy("doc_id").agg(F.array_sort(F.first("spans")).alias("_spans"))
    return (docs.join(spans, "doc_id", "left")
            .withColumn("text", F.when(F.size("_spans") > 0, redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
            .select(*docs.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in the whole documents table."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), work_dir(spark, "personal-data"))
    return found.select("doc_id", *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
