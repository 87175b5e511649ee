"""Token ids of whole texts, with a per-process memory of words already encoded.

A tokenizer spends most of its time on words it has met before. For tokenizers
that split at white space and mark word ends, a text's ids are the joined ids
of its words, so each distinct word is encoded once per Python worker. The
result equals ``Tokenizer.encode(text, add_special_tokens=False)``; words of
plain letters are merged with tiktoken from the same vocabulary, which is
several times faster on single words, and all others by the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from unicodedata import is_normalized

import numpy as np

#: Characters that Python's ``str.split`` takes as white space and tokenizers do not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
#: Stands for the end of a word in the merge ranks; no UTF-8 text holds this byte.
_END = b"\xff"
_ENCODERS: dict[str, WordEncoder] = {}


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself where
    it is printable, else the next free character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with the tokenizer stored in ``path``.

    ``max_words`` bounds the memory of known words (about 200 bytes each);
    when it is full it starts afresh, which costs time only.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._max_words = max_words
        self._known: dict[str, bytes] = {}
        self._bare: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        suffix = model.get("end_of_word_suffix")
        if not suffix:
            raise ValueError(f"{path}: word-wise encoding needs a tokenizer that marks word ends")
        byte = _byte_of_symbol()

        def spelled(token: str) -> bytes:
            stem = token.removesuffix(suffix)
            return bytes(byte[c] for c in stem) + (_END if stem != token else b"")

        single = [bytes([b]) + end for end in (b"", _END) for b in range(256)]
        merged = ["".join(pair) for pair in model["merges"]]
        ranks = {s: i for i, s in enumerate([*single, *map(spelled, merged)])}
        shown = {b: c for c, b in byte.items()}
        names = [shown[s[0]] + (suffix if len(s) > 1 else "") for s in single] + merged
        self._id_of_rank = np.array([model["vocab"].get(n, 0) for n in names], dtype="<u4")
        self._merge = tiktoken.Encoding(os.path.basename(path), pat_str=r"\S+",
                                        mergeable_ranks=ranks,
                                        special_tokens={})._encode_single_piece

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        split = [t.split() if t else [] for t in texts]
        known = self._known
        new = set().union(*split).difference(known)
        if len(known) + len(new) > self._max_words:
            known.clear()
            new = set().union(*split)
        self._learn(new)
        return [self._whole(t) if t and _ODD_SPACE.search(t)
                else np.frombuffer(b"".join([known[w] for w in words]), dtype="<u4")
                for t, words in zip(texts, split, strict=True)]

    def forget(self) -> None:
        """Free the memory of known words."""
        self._known.clear()
        self._bare.clear()

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``. A full stop or comma after letters is a piece
        of its own, and letter case does not matter."""
        if len(self._bare) > self._max_words:
            self._bare.clear()
        known, bare_ids = self._known, self._bare
        stops = {stop: self._whole(stop).tobytes() for stop in ".,"}
        other = []
        for w in words:
            stop = stops.get(w[-1], b"")
            bare = (w[:-1] if stop else w).lower()
            ids = bare_ids.get(bare)
            if ids is None:
                if not (bare.isalpha() and (bare.isascii() or is_normalized("NFC", w)
                                            and "\u03c2" not in bare)):
                    other.append(w)
                    continue
                ids = self._id_of_rank[self._merge(bare.encode() + _END)].tobytes()
                bare_ids[bare] = ids
            known[w] = ids + stop
        for w, e in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False),
                        strict=True):
            known[w] = np.array(e.ids, dtype="<u4").tobytes()


def encoder(path: str) -> WordEncoder:
    """The encoder of ``path`` in this Python process, made on first use."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
