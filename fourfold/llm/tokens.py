"""Whole-text encoding with a public tokenizer, through a cache of chunks.

Byte-level and word-level BPE split a text into pieces before merging, and no
piece runs across a single space or line break between two visible characters.  A text cut
there therefore encodes chunk by chunk to exactly the ids of the whole
text, and most chunks are words seen before.  Texts with unusual white space, or
with a marker such as an end-of-text token spelled out, are encoded in one call instead.

A new word of Latin letters is one piece, so the tokenizer's merges are applied to it
directly.  How the tokenizer writes such a piece is read off from short samples.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

# White space other than the plain space and line break.
_RARE_SPACE = re.compile(
    r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the folder
    that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Stands between new chunks that are encoded together; texts that hold it are encoded whole.
_MARK = "\x01"
# Marks at a word's end.  After a Latin letter they form a piece of their own.
_TAIL = ".,;:!?#*$%&|<>()[]{}\"/-+=~_@"
_LAST_LATIN = 0x24F


class ChunkEncoder:
    """Encodes texts to token ids, or to the character spans of their tokens.

    ``max_chunks`` bounds the cache; a full cache keeps the half it learnt first,
    which holds the frequent words.
    """

    def __init__(self, path: str, spans: bool = False, max_chunks: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        markers = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values() if t.content]
        self._marker = re.compile("|".join(markers) or r"(?!)")
        self._spans = spans
        self._read_letters()
        self._mark = self._tokenizer.encode(" " + _MARK, add_special_tokens=False).ids
        self._max_chunks = max_chunks
        self._cache: dict[str, bytes] = {}
        self._tails: dict[str, bytes] = {}

    def _read_letters(self) -> None:
        """How the tokenizer writes each Latin letter, and what it puts before a word.  Letters
        that do not stay within one piece are left out."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer

        def pieces(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in splitter.pre_tokenize_str(text)]

        start = pieces(" a")[0]
        self._before, self._before_in_line = start[:-1], pieces("\na")[-1][:-1]
        self._line_break, = self._values(["\n"])
        self._letters = {}
        for code in range(_LAST_LATIN + 1):
            found = pieces(f" a{chr(code)}a") if chr(code).isalpha() else []
            if len(found) == 1 and found[0].startswith(start) and found[0].endswith("a"):
                self._letters[code] = found[0][len(start):-1]
        self._word = re.compile("[" + "".join(map(chr, self._letters)) + "]+")

    def _values(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        if self._spans:
            return [np.array(e.offsets, np.int32).tobytes() for e in found]
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _learn(self, chunks: set[str]) -> None:
        """Cache chunks that follow a space, or start with a line break.  Token ids of a word
        with marks at its end are put together from those of the word and the marks."""
        if self._spans:
            return self._learn_whole(list(chunks))
        parted, words = [], set()
        for chunk in chunks:
            word = chunk.rstrip(_TAIL)
            if len(word) < len(chunk) and word and ord(word[-1]) in self._letters:
                parted.append((chunk, word, chunk[len(word):]))
                words.add(word)
            else:
                words.add(chunk)
        cache, tails, model = self._cache, self._tails, self._tokenizer.model
        others, in_lines = [], []
        for word in words.difference(cache):
            first = word[:1] == "\n"
            if self._word.fullmatch(word, first):
                piece = word[first:].translate(self._letters)
                tokens = model.tokenize((self._before_in_line if first else self._before) + piece)
                ids = array("I", [t.id for t in tokens]).tobytes()
                cache[word] = self._line_break + ids if first else ids
            else:
                (in_lines if first else others).append(word)
        self._learn_whole(others)
        cache.update(zip(in_lines, self._values(in_lines)))
        for tail in {p[2] for p in parted}.difference(tails):
            word, both = self._values(["a", "a" + tail])
            tails[tail] = both[len(word):]
        cache.update([(chunk, cache[word] + tails[tail]) for chunk, word, tail in parted])

    def _learn_whole(self, chunks: list[str]) -> None:
        """Encode chunks, many in one text with marks between them."""
        for at in range(0, len(chunks), 512):
            part = chunks[at:at + 512]
            found = self._tokenizer.encode(" " + f" {_MARK} ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == self._mark[-1]) + 1, len(ids) + len(self._mark))
            starts = np.concatenate(([0], ends[:-1]))
            ends = ends - len(self._mark)
            values = ids
            if self._spans:
                # Characters before each chunk: its space, and the earlier chunks with their marks.
                before = np.cumsum([1, *(len(c) + 3 for c in part[:-1])])
                values = np.array(found.offsets, np.int32).reshape(-1, 2)
                values = values - np.repeat(before, np.diff(np.append(starts, len(ids))))[:, None].astype(np.int32)
            self._cache.update((c, values[a:b].tobytes()) for c, a, b in zip(part, starts.tolist(), ends.tolist()))

    def _chunks(self, text: str) -> list[str]:
        if not self._plain(text):
            return [text]
        # Spans are counted from spaces, so their chunks keep their line breaks.
        return (text if self._spans else text.replace("\n", " \n")).split(" ")

    def _plain(self, text: str) -> bool:
        return not ("  " in text or " \n" in text or "\n " in text or text[-1:] == " "
                    or text[:1] == " " or "\n\n\n" in text or text[-2:] == "\n\n" or _MARK in text or _RARE_SPACE.search(text)
                    or self._marker.search(text))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Per text its token ids (uint32), or with ``spans`` an (n, 2) array of
        each token's first and past-the-end character."""
        if len(self._cache) > self._max_chunks:
            self._cache = dict(islice(self._cache.items(), self._max_chunks // 2))
        chunks = [self._chunks(t) for t in texts]
        firsts = self._values([c[0] for c in chunks])
        self._learn(set(chain.from_iterable(c[1:] for c in chunks)).difference(self._cache))
        get = self._cache.__getitem__
        out = []
        for parts, first in zip(chunks, firsts):
            rest = list(map(get, parts[1:]))
            joined = b"".join((first, *rest))
            if not self._spans:
                out.append(np.frombuffer(joined, np.uint32))
                continue
            spans = np.frombuffer(joined, np.int32).reshape(-1, 2)
            if rest:
                starts = np.concatenate(([0], np.cumsum([len(c) + 1 for c in parts[:-1]])))
                counts = np.array([len(first), *map(len, rest)]) // 8
                spans = spans + np.repeat(starts, counts)[:, None].astype(np.int32)
            out.append(spans)
        return out


@lru_cache(maxsize=2)
def shared_encoder(path: str, spans: bool = False) -> ChunkEncoder:
    """The process's encoder for a tokenizer file, with what earlier tasks have learnt."""
    return ChunkEncoder(path, spans)
