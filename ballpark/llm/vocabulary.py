"""Tokenizing by chunks between white space, each distinct chunk once.

For vocabularies that split at white space and drop it, the tokens of a text are those of its chunks in turn.
Corpora repeat most of their words, so a worker keeps what it has computed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import is_normalized

from tokenizers import Tokenizer
from tokenizers.models import BPE

#: Chunks looked up most recently that a Python worker keeps at least, at about 200 bytes each; it keeps up to twice as many.
KEPT = 400_000
#: Settings of a byte-pair model.
OPTIONS = ["dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "fuse_unk", "byte_fallback", "ignore_merges"]
#: Characters of a text that are split at a time.
STRETCH = 1 << 20
#: Marks that follow words and are tokens apart from them.
STOPS = ".,;:!?"
#: White space for ``str.split`` but not for tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"


@cache
def load(path: str) -> Tokenizer:
    """The byte-pair tokenizer in ``path``, once per process. Raises if white space matters to it."""
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)["model"]
    options = {name: spec[name] for name in OPTIONS if spec.get(name) is not None}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["merges"]]
    tokenizer.model = BPE(spec["vocab"], merges, cache_capacity=0, **options)  # chunks are remembered here instead
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in ("The end, he\n  said", "the", "end", ",", "he", "said")]
    if ids[0] != sum(ids[1:], []):
        raise ValueError(f"{path}: its tokens depend on white space, case or punctuation around a word")
    return tokenizer


class Spelling(dict):
    """How a byte-level vocabulary writes each character, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = written = "".join(piece for piece, _ in self.pieces(chr(code)))
        return written


def plain_word(chunk: str) -> bool:
    """Whether a chunk is one lower-case word that normalising and splitting leave as it is."""
    return chunk.isalpha() and chunk.islower() and (chunk.isascii() or chunk == chunk.lower() and is_normalized("NFC", chunk))


class Chunks(dict):
    """Value of each chunk, computed on first use. Values of parts add up to that of the whole."""

    def __init__(self, value: Callable):
        super().__init__()
        self.value = value
        self.older: dict = {}

    def __missing__(self, chunk: str):
        if len(self) >= KEPT:
            self.older = dict(self)
            self.clear()
        if (value := self.older.get(chunk)) is not None:
            self[chunk] = value
            return value
        word = chunk.rstrip(STOPS)
        if word is not chunk and word.lower().isalpha():  # "İ" gains a mark that joins what follows
            value = self[word] + self[chunk[len(word):]]
        elif chunk.isalpha() and not chunk.islower() and "Σ" not in chunk and is_normalized("NFC", chunk) and (low := chunk.lower()) != chunk:
            value = self[low]
        else:
            value = self.value(chunk)
        self[chunk] = value
        return value


def chunks(text: str) -> Iterator[list[str]]:
    """Chunks of a text, a stretch at a time; a stretch ends at white space."""
    start = 0
    while start < len(text):
        end = start + STRETCH
        if end < len(text):
            space = re.compile(r"[ \n]").search(text, end)
            end = space.start() if space else len(text)
        part = text[start:end] if start or end < len(text) else text
        yield [c for c in part.replace("\n", " ").split(" ") if c] if any(c in part for c in SEPARATORS) else part.split()
        start = end
