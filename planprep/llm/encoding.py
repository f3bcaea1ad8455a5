"""Token ids of whole texts, word by word.

A byte-level BPE splits a text into words before it merges, and a single space
between two non-space characters always begins a new word.  So each distinct
word needs encoding only once, and the ids of a text are those of its words in
order.  The marks after a word and a line break within it are encoded apart, so
that "end", "end." and "end,\\nso" share their work.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

#: A single space between two non-space characters.
CUT = re.compile(r" (?=\S)(?<!\s )")
#: White space next to a space, where a text can't be split at every space.
WIDE = re.compile(r" (?:\s|\Z|(?<=\s\s))")
#: Letters that the tokenizer's own word rule knows as such.
LATIN = "".join(c for c in map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250)]) if c.isalpha())
#: Letters, perhaps after a line break; then marks (no apostrophe), then perhaps one more line.
SIMPLE = re.compile(rf"(\n?)([{LATIN}]+)([!-&(-/:-@\[-`{{-~]*)(\n\S+)?").fullmatch


class Words(dict):
    """The ids of words that follow a space, and of those that begin with a
    line break, each encoded when first asked for.  At most ``limit`` are
    remembered; those not used for long go first."""

    def __init__(self, tokenizer, limit: int):
        self.tokenizer, self.half, self.older = tokenizer, limit // 2, {}
        self.model = tokenizer.model
        self.marks = lru_cache(maxsize=10_000)(self.whole)
        as_bytes = tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = str.maketrans({c: as_bytes(c)[0][0] for c in LATIN})
        added = [token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()]
        self.simple = tokenizer.normalizer is None and not any(SIMPLE("a" + token) for token in added)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.encoded(word)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encoded(self, word: str) -> bytes:
        """Nothing merges across the marks after a word or across a single line
        break, and letters alone go to the model without further splitting."""
        found = SIMPLE(word) if self.simple else None
        if not found:
            return self.whole(word if word[:1] == "\n" else " " + word)
        broken, letters, marks, rest = found.groups()
        if marks or rest:
            return self[broken + letters] + (self.marks(marks) if marks else b"") + (self[rest] if rest else b"")
        if not letters.isascii():
            letters = letters.translate(self.letters)
        if broken:
            return self.marks(broken) + packed([token.id for token in self.model.tokenize(letters)])
        return packed([token.id for token in self.model.tokenize("Ġ" + letters)])


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering up to ``max_words``
    words.  Ids come back as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, max_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = Words(self.tokenizer, max_words)

    def encode(self, texts: Iterable[str], batch_chars: int = 2_000_000) -> Iterator[bytes]:
        """The ids of each text, working on about ``batch_chars`` at a time."""
        batch, size = [], 0
        for text in texts:
            batch.append(CUT.split(text) if WIDE.search(text) else text.split(" "))
            size += len(text)
            if size >= batch_chars:
                yield from self._encode(batch)
                batch, size = [], 0
        yield from self._encode(batch)

    def _encode(self, batch: list[list[str]]) -> list[bytes]:
        get = self.known.__getitem__
        return [self.known.whole(words.pop(0)) + b"".join(map(get, words)) for words in batch]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
