"""Spans of regular-expression matches as column expressions, in code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,value:string>>"
RUN = 100


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as ``array<struct<start, end, value>>``.

    The texts between the matches give their positions.  ``pattern`` must not
    match the empty string.  A null text has no matches.
    """
    none = F.array().cast(MATCHES)
    steps = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_run(done: Column, run: Column) -> Column:
        return let(F.aggregate(run, F.struct(done["at"].alias("at"), none.alias("spans")), add), lambda more: F.struct(
            more["at"].alias("at"), F.concat(done["runs"], F.array(more["spans"])).alias("runs")))

    all_ = F.aggregate(in_runs(steps), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCHES}>").alias("runs")),
                       add_run, lambda done: F.flatten(done["runs"]))
    return F.when(text.rlike(pattern), all_).otherwise(none)


def in_runs(items: Column) -> Column:
    """An array cut into arrays of RUN items.  Adding to an array copies it, so long
    results are put together from short runs."""
    return let(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / RUN).cast("int")),
        lambda run: F.slice(all_, run * RUN + 1, F.lit(RUN))))


def labelled(kind: str, rank: int, spans: Column) -> Column:
    """Spans with their kind and its rank, as ``struct<start, rank, end, kind, value>``."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span, in order of start, replaced by its kind in
    brackets.  Of overlapping spans the first is named and all are removed."""

    def cut(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.concat(done["text"], kept, F.when(fresh, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
                     .otherwise("")).alias("text"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
