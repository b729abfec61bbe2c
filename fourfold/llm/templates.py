"""Benchmark questions inside documents, also with other numbers or names.

Words are turned into a template: numbers, capitalised names and units after a
number become typed slots; a run of numbers or of names is one slot, so that values
may have any number of words.  Windows of template words of the benchmark are looked
up in every document, and beside them windows of the plain lower-case words.  Where enough of an item is found in a row, its slots must
be filled consistently: one value of the item always stands for one value of the
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.llm.spans import let
from fourfold.sources.tables import read_table

WINDOW = 8
MIN_LITERALS = 4
MIN_SHARE = 0.5
# Units that become slots after a number.
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "s", "min", "h", "hours", "minutes", "seconds", "days",
         "miles", "feet", "inches", "pounds", "dollars", "euros", "cents", "percent", "degrees")
# A benchmark of up to this many items is sent to every task (about 200 MB at most).
BROADCAST_ITEMS = 20_000


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def template(words: Column) -> Column:
    """Words with slots for numbers, names and units."""
    return F.transform(words, lambda w, i: F.when(_is_number(w), "<number>").when(w != F.lower(w), "<name>").when(
        (i > 0) & _is_number(F.get(words, i - 1)) & w.isin(*UNITS), "<unit>").otherwise(w))


def text_forms(text: Column) -> Column:
    """Two forms of a text, as ``array<struct<plain, tokens, values, starts>>``: its
    template, with the words that fill each token, and its lower-case words.
    ``starts`` has the number of each token's first word."""
    def slotted(words: Column, tokens: Column) -> Column:
        own = F.filter(F.transform(words, lambda w, i: i), lambda i: (i == 0) | ~F.get(tokens, i).isin("<number>", "<name>") | (
            F.get(tokens, i) != F.get(tokens, F.greatest(i - 1, F.lit(0)))))
        return let(own, lambda starts: F.struct(
            F.lit(False).alias("plain"), F.transform(starts, lambda i: F.get(tokens, i)).alias("tokens"),
            F.transform(starts, lambda i, k: F.array_join(F.slice(
                words, i + 1, F.coalesce(F.get(starts, k + 1), F.size(words)) - i), " ")).alias("values"), starts.alias("starts")))

    def plain(words: Column) -> Column:
        return let(F.transform(words, F.lower), lambda low: F.struct(
            F.lit(True).alias("plain"), low.alias("tokens"), low.alias("values"), F.transform(low, lambda w, i: i).alias("starts")))

    return let(text_words(text), lambda words: F.array(let(template(words), lambda tokens: slotted(words, tokens)), plain(words)))


def _agree(p: Column, q: Column) -> Column:
    """Whether two pairs fill a value of the item alike.  At the item's first and
    last token the document's run may hold further words outside the item."""
    def longer(a: Column, b: Column) -> Column:
        return (a["first"] & a["doc"].endswith(F.concat(F.lit(" "), b["doc"]))) | (
            a["last"] & a["doc"].startswith(F.concat(b["doc"], F.lit(" "))))
    return (p["item"] != q["item"]) | (p["doc"] == q["doc"]) | longer(p, q) | longer(q, p)


def _same(p: Column) -> Column:
    """Whether the document has the item's own words."""
    return (p["item"] == p["doc"]) | (p["first"] & p["doc"].endswith(F.concat(F.lit(" "), p["item"]))) | (
        p["last"] & p["doc"].startswith(F.concat(p["item"], F.lit(" "))))


def window_hashes(words: Column) -> Column:
    """A hash for every window of WINDOW words, by joining windows of half the width."""
    def joined(hashes: Column, width: int) -> Column:
        return let(hashes, lambda h: let(F.greatest(F.size(h) - width, F.lit(0)), lambda n: F.zip_with(
            F.slice(h, F.lit(1), n), F.slice(h, F.lit(width + 1), n), lambda a, b: F.xxhash64(a, b))))

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        hashes, width = joined(hashes, width), 2 * width
    return hashes


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it:
    ``doc_id, item_id, first_word, n_words, share, exact``.

    An item counts as found if at least MIN_SHARE of its words lie in matching
    windows at one alignment and its slots are filled consistently.  A run of
    numbers or names counts as one word.  ``exact`` tells that the words are the
    item's own, in any case.  Of several places the one with the largest share is
    given.  Items of fewer than WINDOW words are too short to recognise; null and
    empty texts match nothing; rows that share an id count as one document; other
    columns are ignored.
    """
    hashes = window_hashes(F.col("form.tokens"))
    windows = (benchmark.select("item_id", F.explode_outer(text_forms(F.col("text"))).alias("form"))
               .select("item_id", "form", F.size("form.tokens").alias("item_words"), F.posexplode_outer(hashes).alias("item_at", "hash"))
               .select("item_id", "item_words", "item_at", "hash", "form.plain",
                       F.slice("form.values", F.col("item_at") + 1, F.lit(WINDOW)).alias("item_part"),
                       F.slice("form.tokens", F.col("item_at") + 1, F.lit(WINDOW)).alias("tokens"))
               .where(F.col("plain") | (F.size(F.filter("tokens", lambda w: ~w.startswith("<"))) >= MIN_LITERALS))
               .drop("tokens"))
    if benchmark.count() <= BROADCAST_ITEMS:
        windows = F.broadcast(windows)
    place = F.col("item_at")
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode_outer(text_forms(F.col("text"))).alias("form"))
             .select("doc_id", "form.plain", "form.values", "form.starts", F.posexplode_outer(hashes).alias("at", "hash"))
             .join(windows, ["hash", "plain"])
             .select("doc_id", "item_id", "plain", "item_words", "item_at", (F.col("at") - place).alias("shift"),
                     F.get("starts", F.col("at")).alias("word"),
                     F.transform(F.arrays_zip(F.col("item_part").alias("item"), F.slice("values", F.col("at") + 1, F.lit(WINDOW)).alias("doc")),
                                 lambda p, k: F.struct(p["item"].alias("item"), p["doc"].alias("doc"), (place + k == 0).alias("first"),
                                                       (place + k == F.col("item_words") - 1).alias("last"))).alias("pairs")))
    pairs = F.array_distinct(F.flatten("pairs"))
    covered = F.array_distinct(F.flatten(F.transform("at", lambda i: F.sequence(i, i + (WINDOW - 1)))))
    places = (found.groupBy("doc_id", "item_id", "plain", "shift")
              .agg(F.collect_set("item_at").alias("at"), F.collect_set("pairs").alias("pairs"),
                   F.max("item_words").alias("item_words"), F.min("word").alias("first_word"))
              .select("doc_id", "item_id", "plain", "item_words", "first_word", F.size(covered).alias("n_words"),
                      (F.size(covered) / F.col("item_words")).alias("share"), pairs.alias("pairs"))
              .where(F.col("share") >= MIN_SHARE)
              .withColumn("exact", F.col("plain") | F.forall("pairs", _same))
              .withColumn("fits", F.col("plain") | F.forall("pairs", lambda p: F.forall("pairs", lambda q: _agree(p, q))))
              .groupBy("doc_id", "item_id").agg(F.collect_list(F.struct(
                  "share", "exact", (-F.col("first_word")).alias("before"), "n_words", "plain", "fits", "item_words")).alias("places")))
    # Part of a plain copy does not count where the template shows values that contradict each other.
    kept = F.filter("places", lambda p: p["fits"] & (~p["plain"] | (p["share"] == 1) | ~F.exists(
        "places", lambda q: ~q["fits"] & (F.abs(p["before"] - q["before"]) < p["item_words"]))))
    return (places.select("doc_id", "item_id", F.array_max(kept).alias("best")).where("best is not null")
            .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.share", "best.exact"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark item is found.
    Documents without an id stay."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
