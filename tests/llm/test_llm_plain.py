"""Helpers that need no Spark, against brute force and whole-text encoding."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fourfold.llm import packing, quality, repetition, similar_sets, token_counts
from fourfold.llm.tokens import ChunkEncoder, tokenizer_path

TEXTS = ["", " ", " a  b", "a\n\nb  ", "it's 12 o'clock's <|endoftext|> x", "é ǘ ñ", "a ́b c", "tab\tx y", "日本 語 x",
         "🎉 🎉🎉 a", "a\xa0b c  d", "İ ſ ΑΣ", "x \x01 y", "one two, three. One two", "w " * 3000,
         "a <|endoftext|>", "<|endoftext|>", "one<|endoftext|>two", "a <|endof text|> b", "a xİ. b é, c", "b İ? x"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_like_whole_texts(name):
    path = tokenizer_path(name)
    whole = Tokenizer.from_file(path)
    ids, spans = ChunkEncoder(path), ChunkEncoder(path, spans=True)
    for _ in range(2):
        for text, a, b in zip(TEXTS, ids.encode(TEXTS), spans.encode(TEXTS)):
            want = whole.encode(text, add_special_tokens=False)
            assert a.tolist() == want.ids
            assert [tuple(x) for x in b.tolist()] == want.offsets


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_texts_encode_like_the_library(name):
    rng = random.Random(9)
    letters = "aeinrstABÉéñüßŒœİıŉſǆΣς" + "'’-.,;:!?0123\u0301\n語"
    texts = [rng.choice([" ", "\n", " \n"]).join("".join(rng.choices(letters, k=rng.randint(0, 9))) for _ in range(rng.randint(1, 12)))
             for _ in range(6000)] + ["\na", "a\n", "a\n\n", "\n\na b\n\nc", "a\n\n\nb", "\n", "\n\n", "a\nb, c\nd. e"]
    whole = Tokenizer.from_file(tokenizer_path(name))
    got = ChunkEncoder(tokenizer_path(name)).encode(texts)
    assert [g.tolist() for g in got] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_repeated_windows_match_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        words = [rng.choice("abcdé") for _ in range(rng.randint(1, 60))] * rng.choice([1, 2])
        found = repetition.measure(" ".join(words))
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert found["n_repeat_words"] == len(inside)
        assert (found["n_words"], found["word_chars"]) == (len(words), len(words))


def test_crossing_tokens_go_to_the_larger_part():
    own, crossing = token_counts.token_shares(np.array([0, 3, 5]), np.array([3, 5, 9]), np.array([0, 4, 6, 10]))
    assert own.tolist() == [2, 0, 1] and crossing.tolist() == [1, 0, 1]


def test_schedule_fills_windows_exactly():
    rng = random.Random(5)
    for trial in range(40):
        totals = [rng.choice([1, 50, 5000, 40000]) for _ in range(rng.choice([1, 3, 20]))]
        plan = packing.Schedule.plan(totals, None if trial % 2 else [rng.random() for _ in totals])
        queues, starts, lengths = [], [], []
        for q, total in enumerate(totals):
            at = 0
            while at < total:
                n = min(total - at, rng.choice([1, 700, 9000]))
                queues.append(q), starts.append(at), lengths.append(n)
                at += n
        pieces, owner = packing.seat_documents(plan, np.array(queues), np.array(starts), np.array(lengths))
        seats: dict[int, list] = {}
        for doc in range(len(queues)):
            own = sorted(pieces[owner == doc].tolist())
            assert [p[0] for p in own] == np.cumsum([0, *(p[1] for p in own[:-1])]).tolist()
            assert sum(p[1] for p in own) == lengths[doc]
        for _, n, sequence, offset in pieces.tolist():
            seats.setdefault(sequence, []).append((offset, n))
        for held in seats.values():
            end = 0
            for offset, n in sorted(held):
                assert offset == end
                end += n
            assert end == packing.SEQUENCE or end & (end - 1) == 0
        assert sorted(seats) == list(range(len(seats)))


def test_similar_sets_share_a_block_and_pass_the_sketch():
    rng = random.Random(11)
    for _ in range(300):
        base = [str(rng.randint(0, 10 ** 6)) for _ in range(rng.randint(5, 400))]
        other = list(base)
        for _ in range(rng.randint(0, max(1, len(base) // 20))):
            other[rng.randrange(len(other))] = "new"
        a, b = (similar_sets.shingle_set(" ".join(w)) for w in (base, other))
        if similar_sets.similar(a, b):
            assert set(similar_sets.index_blocks(a)) & set(similar_sets.index_blocks(b))
            assert similar_sets.may_be_similar(similar_sets.parity_sketch(a), similar_sets.parity_sketch(b), len(a), len(b))


def test_hinge_model_separates_classes():
    rng = np.random.default_rng(2)
    labels = np.arange(200) % 2
    rows = [np.unique(np.append(rng.integers(2, 50, 10), y)).astype(np.int32) for y in labels]
    ratio = np.ones(50)
    model = quality.QualityModel(ratio, quality.fit_hinge(rows, labels, ratio))
    assert ((np.array([model.margin(r) for r in rows]) > 0) == labels).mean() > 0.98
