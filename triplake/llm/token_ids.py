"""Texts to token ids, through the `tokenizers` library.

A byte-level tokenizer splits a text into words by a fixed pattern and merges
the bytes of each word. Words recur, and merging them is what takes the time,
so each distinct word is merged once per worker and its ids remembered. Arrow
cuts the texts at their spaces and puts the ids of the pieces together, so that
Python handles each distinct piece once. The ids equal those that the library
gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from triplake.llm.corpus import slices

END_ID = 2  # closes every document
KEPT_CHUNKS = 300_000  # remembered per worker; either memory starts afresh when full
KEPT_WORDS = 400_000
TEXT_CHARS = 6_000_000  # encoded at a time: the more, the fewer pieces recur in the next slice

# The split pattern of byte-level tokenizers, as public vocabularies define it.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word holds a space before a visible character, except at its start.
_CUT = regex.compile(r"(?= \S)", regex.V1)
_PLAIN = re.compile(r" [^\s']+")
_MARKS = ".,;:!?"
_END = np.array([END_ID], "<u4").tobytes()


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class Encoder:
    """Encodes texts; the ids of recurring words are remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        split = made["pre_tokenizer"] or {}
        # Tokens with ids of their own wherever their name stands in a text, such as <|endoftext|>.
        names = "|".join(regex.escape(t["content"]) for t in made["added_tokens"])
        self.added = regex.compile(names) if names else None
        self.by_word = (
            made["normalizer"] is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
        )
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.spaced = np.zeros(self.vocabulary, bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.spaced[number] = token.startswith(self.letters[32])
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _spelled(self, text: str) -> str:
        return text.encode("utf-8", "replace").decode("latin-1").translate(self.letters)

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = array("I", [t.id for t in self.model.tokenize(self._spelled(word))]).tobytes()
        return ids

    def _merge(self, words: list[str]) -> None:
        """Remember the ids of words that begin with a space.

        No token holds letters of two words, so they go through the model many
        at a time; a token that begins with a space then begins the next word.
        """
        for a in range(0, len(words), 500):
            part = words[a : a + 500]
            ids = np.array([t.id for t in self.model.tokenize(self._spelled("".join(part)))], "<u4")
            begins = (np.flatnonzero(self.spaced[ids]) * 4).tolist()
            packed = ids.tobytes()
            self.words.update(zip(part, map(packed.__getitem__, map(slice, begins, [*begins[1:], len(packed)])), strict=True))

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks, from those of their words.

        Chunks that differ only in the marks after a word, or in the line that
        follows it, share that word.
        """
        known, merged, word = self.known, self.words, self._word
        plain = [c for c in chunks if _PLAIN.fullmatch(c)]
        others = [c for c in chunks if not _PLAIN.fullmatch(c)] if len(plain) < len(chunks) else []
        heads = {c.partition("\n")[0] for c in others}
        plain += [h for h in heads.difference(plain) if h not in known and _PLAIN.fullmatch(h)]
        words = [w if (w := c.rstrip(_MARKS))[-1].isalpha() else c for c in plain]
        self._merge([w for w in set(words) if w not in merged])
        known.update(zip(plain, [merged[w] if len(w) == len(c) else merged[w] + word(c[len(w) :]) for c, w in zip(plain, words, strict=True)], strict=True))
        for chunk in others:
            head, _, rest = chunk.partition("\n")
            if rest and not rest[0].isspace() and _PLAIN.fullmatch(head):
                known[chunk] = known[head] + word("\n") + b"".join(map(word, _WORD.findall(rest)))
            else:
                known[chunk] = b"".join(map(word, _WORD.findall(chunk)))

    def _ids(self, chunks: list[str]) -> list[bytes]:
        self._learn([c for c in dict.fromkeys(chunks) if c not in self.known])
        return [self.known[c] for c in chunks]

    def _joined(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without the closing one."""
        stored = pa.array([t.encode("utf-8", "replace") for t in texts], pa.large_binary()).view(pa.large_string())
        parts = pc.split_pattern(stored, " ")
        distinct = parts.flatten().dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        place, starts = distinct.indices.to_numpy().copy(), parts.offsets.to_numpy()[:-1]
        # A text's first part has no space before it.
        first = [names[i] for i in place[starts].tolist()]
        place[starts] = np.arange(len(names), len(names) + len(first))
        ids = pa.array(self._ids([*[" " + x for x in names], *first]), pa.large_binary()).take(pa.array(place))
        found = pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        # White space after a space belongs to the same word, so those texts are cut elsewhere.
        blank = np.array([not x or x[0].isspace() for x in names] + [False] * len(first))
        if blank.any():
            for i in np.flatnonzero(np.add.reduceat(blank[place], starts)).tolist():
                found[i] = b"".join(self._ids(_CUT.split(texts[i])))
        return found

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array([*x.ids, END_ID], "<u4").tobytes() for x in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, the closing id last.

        A null text counts as empty.
        """
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self._whole(texts)
        whole = [i for i, t in enumerate(texts) if self.added and self.added.search(t)]
        if whole:
            found = dict(zip(whole, self._whole([texts[i] for i in whole]), strict=True))
            others = iter(self.encode([t for i, t in enumerate(texts) if i not in found]))
            return [found[i] if i in found else next(others) for i in range(len(texts))]
        out = []
        for a, b in slices(texts, TEXT_CHARS):
            if len(self.known) > KEPT_CHUNKS:
                self.known.clear()
            if len(self.words) > KEPT_WORDS:
                self.words.clear()
            out += [ids + _END for ids in self._joined(texts[a:b])]
        return out


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker and vocabulary, so what it remembers outlives a task."""
    return Encoder(path)
