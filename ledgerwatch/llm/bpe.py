"""Byte-pair encoding and decoding of whole texts, with an index of pair occurrences.

A tokenizer file names the vocabulary, the merge ranks and how texts are normalised and cut
into words. All words of a batch of texts that are not known yet are encoded together: every
adjacent pair of symbols that can merge is mapped to all its places, the pair of lowest rank is
merged in all its places at once, and only the lists of the pairs next to those places change.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a task remembers; beyond it the memory starts anew.
REMEMBERED = 500_000

#: Characters of text whose words are encoded together, but for longer texts.
TOGETHER = 1 << 22


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints, else the next free one from U+0100."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class Codec:
    """The ids of texts under one tokenizer file, and the texts of ids.

    The file's own normaliser and word splitter are used as the `tokenizers` library runs them.
    Special tokens in a text get their own ids; truncation and padding stay off.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = rules["model"]
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.symbol = {i: s for s, i in [*self.vocab.items(), *special.items()]}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in pairs]
        # The ids of the 256 bytes, inside a word and at its end.
        self.inner = np.array([self.vocab[x] for x in byte_letters()], np.int64)
        self.last = np.array([self.vocab[x + self.suffix] for x in byte_letters()], np.int64)
        # All pairs that can merge as one ascending number each, and their ranks.
        self.base = max(self.symbol) + 2
        codes = np.array([left * self.base + right for left, right, _ in self.merges] + [np.iinfo(np.int64).max])
        self.rank = np.argsort(codes)
        self.codes = codes[self.rank]
        self.words: dict[str, bytes] = {}

    def mergeable(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the pairs can merge, and the ranks of these."""
        codes = left * self.base + right
        at = self.codes.searchsorted(codes)
        found = (self.codes[at] == codes).nonzero()[0]
        return found, self.rank[at[found]]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Words aren't empty and hold no line breaks."""
        letters = np.frombuffer("".join(w + "\n" for w in words).encode(), np.uint8)
        ids, ends = self.inner[letters], (letters == 10).nonzero()[0]
        ids[ends - 1] = self.last[letters[ends - 1]]
        ids[ends] = -1  # part of no pair, so words stay apart
        before, after = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)

        # The places of each pair that can merge, under the rank of its merge.
        places: dict[int, list[int]] = defaultdict(list)
        found, ranks = self.mergeable(ids[:-1], ids[1:])
        order = np.argsort(ranks, kind="stable")
        own, starts = np.unique(ranks[order], return_index=True)
        for rank, group in zip(own.tolist(), np.split(found[order], starts[1:])):
            places[rank] = group.tolist()
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            i = np.unique(np.array(places.pop(rank)))
            j = after[i]
            still = (ids[i] == left) & (ids[j] == right)  # else a merge nearby has used a symbol
            i, j = i[still], j[still]
            if left == right and len(i) > 1:  # of places that overlap, every other one merges
                n = np.arange(len(i))
                first = np.maximum.accumulate(np.where(np.append(True, i[1:] != j[:-1]), n, 0))
                i, j = i[(n - first) % 2 == 0], j[(n - first) % 2 == 0]
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            before[k] = i
            h = before[i]
            at = np.concatenate([i, h])
            found, ranks = self.mergeable(ids[at], ids[np.concatenate([k, i])])
            for new, place in zip(ranks.tolist(), at[found].tolist()):
                if new not in places:
                    heapq.heappush(active, new)
                places[new].append(place)
        left = ids >= 0
        stops = (4 * np.cumsum(left)[ends]).tolist()
        out = ids[left].astype("<u4").tobytes()
        return [out[a:b] for a, b in zip([0, *stops], stops)]

    def cut_words(self, normal: str) -> list[str]:
        """The words of a normalised chunk of text without white space."""
        if normal.isalpha():  # one word; the splitter would say the same at more cost
            return [normal]
        return [normal[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(normal)]

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of chunks of text that hold no white space."""
        normal = self.normalizer.normalize_str(" ".join(chunks)).split(" ") if chunks else []
        parts = dict(zip(chunks, map(self.cut_words, normal), strict=True))
        distinct = list({w for ws in parts.values() for w in ws})
        ids = dict(zip(distinct, self.merge(distinct))) if distinct else {}
        self.words.update((c, b"".join(map(ids.__getitem__, ws))) for c, ws in parts.items())

    def chunks(self, text: str) -> list[str]:
        """The text between white space. (Python also splits at four control characters that are none.)"""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.normalizer.normalize_str(text).split(" ")
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split: list[list[list[str] | bytes]] = []
        for text in texts:
            plain = not any(t in text for t in self.special)
            pieces = [text] if plain else self.cut.split(text)
            split.append([self.special.get(p) or self.chunks(p) for p in pieces if p])
        needed = set()
        for pieces in split:
            needed.update(*(p for p in pieces if isinstance(p, list)))
        new = needed - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED:
            self.words, new = {}, needed
        self.learn(new)
        of = self.words.__getitem__
        return [b"".join(p if isinstance(p, bytes) else b"".join(map(of, p)) for p in pieces) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The symbols of the ids, joined by spaces, as the library does for a file that names no decoder."""
        return " ".join(map(self.symbol.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """The codec of a tokenizer file's content, made once in each Python process."""
    return Codec(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, path: str) -> Column:
    """The ids of each text under the tokenizer file at `path`, as binary (little-endian unsigned
    32-bit integers). Null texts count as empty and have no ids. The file is read here and sent
    to the tasks once; its size is that of the vocabulary."""
    shared = spark.sparkContext.broadcast(read_definition(path))

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        rows = codec(shared.value)
        texts = texts.fillna("")
        together = texts.str.len().cumsum() // TOGETHER
        out = [x for _, part in texts.groupby(together.to_numpy()) for x in rows.encode(part.tolist())]
        return pd.Series(out, dtype=object)

    return of(text)


def decode(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text of each column of ids as `encode` gives them; null ids give an empty text."""
    shared = spark.sparkContext.broadcast(read_definition(path))

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series([codec(shared.value).decode(x or b"") for x in rows], dtype=object)

    return of(ids)
