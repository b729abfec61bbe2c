"""Corpus operators on small tables with odd rows.  All names, numbers and keys are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fourfold.llm import (packing, personal_data, quality, repetition, secret_scan, similar_sets, templates,
                          token_counts, token_files)
from fourfold.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, queue string"


def words(n: int, seed: int = 0) -> list[str]:
    return [hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:6].translate(str.maketrans("0123456789", "ghijklmnop"))
            for i in range(n)]


LONG = " ".join(words(60))
ROWS = [(1, LONG, "en", "a", 1, "x"), (2, LONG, "en", "a", 1, "x"), (3, LONG.replace(words(60)[5], "other"), "en", "b", 1, "x"),
        (4, None, None, None, None, None), (5, "", "en", "b", 0, "x"), (6, "short text", "en", "b", 0, "x"),
        (6, "short text", "en", "b", 0, "x"), (None, "no id here at all", "en", None, 0, "x"),
        (7, " ".join(words(5000, 7)), "en", "a", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition(docs, empty):
    got = {r["doc_id"]: r for r in repetition.repetition_rules(docs).collect()}
    assert got[1]["kept"] and not got[4]["kept"] and got[6]["base_failed"] and got[7]["n_words"] == 5000
    assert repetition.repetition_rules(empty).count() == 0


def test_section_tokens_add_up(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    got = token_counts.section_token_counts(docs.where("doc_id in (1, 7)"), path).groupBy("doc_id").sum("n_tokens").collect()
    whole = Tokenizer.from_file(path)
    assert {r[0]: r[1] for r in got} == {i: len(whole.encode(t, add_special_tokens=False).ids)
                                         for i, t in ((1, LONG), (7, ROWS[-1][1]))}
    assert token_counts.section_token_counts(empty, path).count() == 0
    lines = docs.select("doc_id", F.when(F.col("doc_id") == 6, "one\n\ntwo\n").otherwise(F.col("text")).alias("text"))
    got = token_counts.section_token_counts(lines.where("doc_id in (4, 5, 6)").distinct(), path).collect()
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in got) == [(4, 0, 0), (5, 0, 0), (6, 0, 4), (6, 4, 5), (6, 5, 9), (6, 9, 9)]
    assert all(r["n_tokens"] == 0 for r in got if r["start"] == r["end"])


def test_token_files_round_trip(docs, empty, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    files = token_files.documents_as_token_files(docs, path, scratch + "/ids")
    whole = Tokenizer.from_file(path)
    want = sorted((r[0] or -1, whole.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in ROWS)
    assert sorted((r["doc_id"] or -1, list(r["ids"])) for r in files.collect()) == want
    assert token_files.documents_as_token_files(empty, path, scratch + "/none").count() == 0


def test_packing_holds_every_token_once(docs, empty, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(docs, path, scratch + "/ids").collect()
    whole = Tokenizer.from_file(path)
    for doc, text in ((1, LONG), (4, "")):
        ids = whole.encode(text, add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            part = b"".join(i.to_bytes(4, "little") for i in ids[r["start"]:r["start"] + r["length"]])
            assert r["ids_crc32"] == zlib.crc32(part)
    assert packing.pack(empty, path, scratch + "/none").count() == 0


@pytest.mark.parametrize("weights", [None, {"s2": 3.0, "s3": 1.0, "s4": 1.0, "s5": 1.0, "s0": 6.0, "s1": 6.0}])
def test_more_sources_than_queues_keep_their_shares(spark, scratch, monkeypatch, weights):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    sizes = [200, 190, 90, 60, 30, 30]
    rows = [(s * 1000 + i, f"s{s}", "word " * 99) for s, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    pieces = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), scratch + "/ids", weights).collect()
    held, of_doc, ends = {}, {}, {}
    for p in pieces:
        held.setdefault(p["sequence_id"], {}).setdefault(p["source"], []).append(p["length"])
        of_doc[p["doc_id"]] = of_doc.get(p["doc_id"], 0) + p["length"]
        ends.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert p["doc_tokens"] >= p["start"] + p["length"]
    assert len(of_doc) == len(rows) and set(of_doc.values()) == {pieces[0]["doc_tokens"]}
    for seats in ends.values():
        assert sorted(seats)[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(sorted(seats), sorted(seats)[1:]))
    # Over the first windows every source has given its share, to within two documents.
    first = range(4)
    want = [weights[f"s{s}"] for s in range(6)] if weights else sizes
    for s in range(6):
        given = sum(sum(held[w].get(f"s{s}", [])) for w in first)
        assert abs(given - want[s] / sum(want) * len(first) * packing.SEQUENCE) <= 2 * pieces[0]["doc_tokens"]


def test_similar_documents_match_brute_force(spark, docs, empty, scratch):
    got = {r["doc_id"]: r["component_id"] for r in similar_sets.similar_documents(docs, scratch + "/a").collect()}
    assert (got[1], got[2], got[3]) == (1, 1, 1) and got[4] == 4 and got[5] == 5 and got[6] == 6
    assert similar_sets.similar_documents(empty, scratch + "/b").count() == 0
    base, texts = words(80, 3), []
    for i in range(60):
        changed = list(base if i % 3 else words(80, i))
        for k in range(i % 7):
            changed[(i * 13 + k * 17) % 80] = f"w{i}{k}"
        texts.append((i, " ".join(changed)))
    sets = {i: set(zip(*(t.split()[k:] for k in range(5)))) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = similar_sets.similar_documents(spark.createDataFrame(texts, "doc_id long, text string"), scratch + "/c")
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group


def test_secrets(spark, empty, scratch):
    texts = [(1, 'é password = "abcdefgh12" and secret:short x'), (2, "AKIA" + "AB12" * 4 + " " + "0af3" * 9), (3, None),
             (4, "key 9fK2xQ7vLm4TzR8bWc1NpY6s end"), (5, "plain words only"), (6, "x1" + "z" * 60)]
    rows = {r["doc_id"]: r for r in secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), scratch + "/s").collect()}
    spans = {k: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for k, r in rows.items()}
    assert spans[1] == [("assign", 2, 24)] and spans[2] == [("access", 0, 20), ("hex", 21, 57)]
    assert spans[4] == [("random", 4, 28)] and spans[3] == spans[5] == spans[6] == []
    assert secret_scan.find_secrets(empty, scratch + "/e").count() == 0


def test_personal_data(spark, empty, scratch):
    texts = [(1, "é ask ann.b@mail.example.com_x@b.co now"), (2, "ip 10.0.0.256 and 10.0.0.25.7 é +1 (555) 010-9999."),
             (3, "card 4111 1111 1111 1111 or 4111 1111 1111 1112"), (4, None), (5, "")]
    rows = personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), scratch + "/p").collect()
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base"]] for r in rows}
    first = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[0][1])]
    assert spans[1] == [("email", *s) for s in first]
    assert spans[2] == [("ip", 18, 27), ("phone", 32, 49)] and spans[3] == [("card", 5, 24)] and spans[4] == spans[5] == []
    assert personal_data.find_personal_data(empty, scratch + "/q").count() == 0


def test_telling_words_are_found_in_the_whole_document(spark, scratch):
    """The name and the address are made up for the test."""
    far = " filler" * 40
    texts = [(1, "Quillon" + far + " q@example.com by Quillon"), (2, "q@example.com" + far + " Quillon")]
    texts += [(i, "plain filler words") for i in range(3, 30)]
    rows = personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), scratch + "/p").collect()
    spans = {r["doc_id"]: [s["start"] for s in r["spans"] if s["kind"] == "remove"] for r in rows}
    assert spans[1] == [0, len(texts[0][1]) - 7] and spans[2] == [len(texts[1][1]) - 7] and not spans[3]


def test_reparameterised_question_is_found(spark, docs, empty):
    item = "Anna walks 12 km to the old mill and then Anna walks back home before the rain starts again"
    leaks = spark.createDataFrame([(1, "so " + item + " end"), (2, item.replace("Anna", "Boris").replace("12", "40")),
                                   (3, item.replace("Anna", "Boris", 1)), (4, "nothing here"), (5, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    got = {r["doc_id"]: r["exact"] for r in templates.benchmark_leaks(leaks, bench).collect()}
    assert got == {1: True, 2: False}
    assert templates.drop_leaked(docs, bench).count() == len(ROWS)
    assert templates.benchmark_leaks(empty, bench).count() == 0


def test_plain_copies_are_found_in_any_case(spark):
    item = "Anna Berg paid 12 euros and Carl Dahl paid 7 euros for 3 Red Apples from Old Town Market"
    leaks = spark.createDataFrame([(1, item.lower()), (2, "SEE " + item.upper()), (3, item), (4, "paid for apples")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert {r["doc_id"]: r["exact"] for r in templates.benchmark_leaks(leaks, bench).collect()} == {1: True, 2: True, 3: True}


def test_values_may_have_another_number_of_words(spark):
    item = ("Anna walks 12 km to the old mill and then rests for 90 minutes before she and Anna walk home "
            "with 5 bags of flour that cost her 20 euros at the shop")
    other = item.replace("Anna", "Mary Ann").replace("12", "3.5").replace("90", "1,200").replace("20", "7.25")
    leaks = spark.createDataFrame([(1, "Question " + other), (2, other.replace("Mary Ann", "Eve", 1))], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert {r["doc_id"]: r["exact"] for r in templates.benchmark_leaks(leaks, bench).collect()} == {1: False}


def test_similar_texts_under_one_id_are_linked(spark, scratch):
    base, other = words(60, 8), words(60, 9)
    near = " ".join([*base[:59], "changed"])
    rows = [(1, " ".join(other)), (1, " ".join(base)), (2, near), (None, " ".join(other[:59] + ["else"])), (3, " ".join(other[:59] + ["end"]))]
    found = similar_sets.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/s").collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (2, 1), (None, 1), (3, 1)}


def test_quality_follows_the_share_of_all_labels(spark):
    docs = spark.range(1400).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 7 > 0).cast("int").alias("quality"))
    model = quality.train_quality(docs, labels, per_class=100, counted_per_class=100)
    assert model.score("the same text") == pytest.approx(6 / 7, abs=0.07)


def test_quality_does_not_depend_on_layout_or_other_columns(spark):
    texts = [(i, " ".join(words(30, i % 40) + (["good"] if i % 3 else ["bad"]) * (i % 5)), 7, 7) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int, score int")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) AS quality")
    one, many = (quality.train_quality(docs.repartition(n), labels.repartition(n)) for n in (1, 7))
    assert [one.score(t[1]) for t in texts[:50]] == [many.score(t[1]) for t in texts[:50]]
    scored = quality.score_quality(docs, one, "quality_score")
    assert scored.columns == [*docs.columns, "quality_score"] and scored.where("score = 7").count() == 300


def test_quality_on_held_out_rows(spark, empty, sf001):
    found = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(sf001 + "/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("score", "quality", "predicted").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)
    model = quality.train_quality(empty, labels)
    assert quality.score_quality(empty, model).count() == 0
