"""Token ids of many texts at once, for byte-level BPE vocabularies without word ends.

Texts are cut at single spaces; each distinct piece of a batch is encoded once, and the ids
of the texts are put together from those of their pieces. That is exact, since such a
vocabulary never joins characters across the start of a word.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from ledgerwatch.llm.bpe import byte_letters

#: Contractions, then words, numbers and other characters with the space before them, then white space.
SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE = r"[\x09-\x0D \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Pieces that are empty or have white space at either end.
BARE = rf"^{_SPACE}|{_SPACE}$|^$"


class TokenIds:
    """Encodes texts as the tokenizer file with content `definition` does; special tokens in texts get their ids."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        byte = {letter: value for value, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, word)): i for word, i in rules["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        for text in self.special:
            ranks.pop(text.encode(), None)
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.largest = max([*ranks.values(), *self.special.values()])
        self.length = np.zeros(self.largest + 1, np.int64)
        for word, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.length[i] = len(word)

    def one(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)

    def many(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the place where each text's ids end. Null texts are empty."""
        split = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        codes, starts = coded.indices.to_numpy().copy(), split.offsets.to_numpy()
        starts = starts - starts[0]
        pieces = coded.dictionary
        # A piece next to more white space is cut differently; a text with one is encoded whole.
        bare = pc.match_substring_regex(pieces, BARE).to_numpy(zero_copy_only=False)
        odd = np.logical_or.reduceat(bare[codes], starts[:-1]) if len(texts) else np.zeros(0, bool)

        rest = pieces.filter(pa.array(~bare))
        pool = [self.one("".join(" " + p for p in rest.to_pylist()))]
        text_ends = np.cumsum(np.where(bare, 0, pc.binary_length(pieces).to_numpy() + 1))
        last = np.searchsorted(np.cumsum(self.length[pool[0]]), text_ends, "right")
        # The first piece of a text has no space before it, so it gets an entry of its own.
        heads: dict[str, int] = {}
        for i, whole in enumerate(odd):
            text = texts[i].as_py() or "" if whole else pieces[int(codes[starts[i]])].as_py()
            if whole:
                codes[starts[i] : starts[i + 1]] = len(pieces)
            codes[starts[i]] = len(pieces) + 1 + heads.setdefault(text, len(heads))
        pool += map(self.one, heads)
        ends = np.concatenate([last, last[-1:], (last[-1] if len(last) else 0) + np.cumsum([len(x) for x in pool[1:]])]).astype(np.int64)
        begins = np.concatenate([[0], ends[:-1]])
        size = (ends - begins)[codes]
        until = np.cumsum(size)
        ids = np.concatenate(pool)[np.repeat(begins[codes] - until + size, size) + np.arange(size.sum())]
        return ids, until[starts[1:] - 1] if len(texts) else until


@lru_cache(maxsize=2)
def token_ids(definition: str) -> TokenIds:
    """The encoder of a tokenizer file's content, made once in each Python process."""
    return TokenIds(definition)
