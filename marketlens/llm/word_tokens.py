"""Token ids of whole texts by a BPE vocabulary with word ends, encoding each distinct word once.

The tokenizer drops white space and never joins letters across it, so a text's ids are those of its words in
order. Words are remembered between texts. Words of Latin letters, digits and common marks are merged by
tiktoken with the same vocabulary, which takes a fraction of the time; all others go to the tokenizer itself.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words remembered at most; then a new memory is begun.
REMEMBERED = 800_000
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-įı-ſ"
_PLAIN = re.compile(f"[{_LETTERS}0-9!-/:-@\\[-`{{-~‐-‧]+").fullmatch
#: Stands between words that are encoded together.
_BREAK = "\x02"
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|{_BREAK}|[^{_LETTERS}0-9{_BREAK}]+")
#: White space to Python, but not to the tokenizer.
_CONTROLS = re.compile("[\x1c-\x1f]")
_WORD_END = "\x00"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids, without special tokens being added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        byte_of, ids = _byte_of_character(), {}
        for token, number in content["model"]["vocab"].items():
            if token not in special:
                ended = token.endswith("</w>")
                data = bytes(byte_of[c] for c in (token[:-4] if ended else token))
                ids[data + _WORD_END.encode() * ended] = number
        # Word ends attach to the last byte before anything else is merged.
        merged = sorted(ids, key=lambda t: (len(t) != 2 or t[-1] != 0, len(t) != 1, ids[t]))
        ranks = {t: k for k, t in enumerate([bytes([b]) for b in range(256) if bytes([b]) not in ids] + merged)}
        self.ids = np.array([ids.get(t, 0) for t in ranks], dtype="<u4")
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.pause = ranks[(_BREAK + _WORD_END).encode()]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if _PLAIN(w) and "<|" not in w]
        for word in set(words).difference(plain):
            self.known[word] = self._direct(word)
        parts = _PARTS.findall(_BREAK.join([*plain, ""]).lower())
        tokens = np.array(self.merges.encode_ordinary(_WORD_END.join([*parts, ""])), dtype=np.int64)
        ids, start = self.ids[tokens].tobytes(), 0
        for word, end in zip(plain, (4 * np.flatnonzero(tokens == self.pause)).tolist()):
            self.known[word] = ids[start:end]
            start = end + 4

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [None if _CONTROLS.search(t) else t.split() for t in texts]
        missing = set().union(*filter(None, split)).difference(self.known)
        if missing:
            self._learn(list(missing))
        get = self.known.__getitem__
        return [self._direct(t) if w is None else b"".join(map(get, w)) for t, w in zip(texts, split)]
