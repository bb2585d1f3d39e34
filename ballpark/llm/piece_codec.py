"""Encoding and decoding with merge-type SentencePiece vocabularies.

A stretch of text starts as a list of characters. An agenda holds the adjacent pairs that together are a piece of
the vocabulary, best score first and leftmost first among equals. The first pair is merged, its neighbours form new
pairs, and so on until the agenda is empty. Characters without a piece are written as bytes.

No piece goes on from another character into white space, so nothing merges across the start of white space. Texts are
therefore cut there, and a worker remembers the stretches it has met.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ballpark.llm.tables import small_batches

#: How pieces write a space.
SPACE = "▁"
#: White space as Unicode defines it, and the character that stands for a space.
BLANK = rf"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000{SPACE}"
#: White space and what follows it up to the next white space. A carriage return can be part of a piece after other characters.
STRETCHES = re.compile(rf"[{BLANK}]*+(?:[^{BLANK}]|\r[{BLANK}]*+)++|[{BLANK}]++")
#: Where one stretch ends and another starts.
CUT = re.compile(rf"[^{BLANK}](?!\r)[{BLANK}]")


#: Characters that are cut into stretches at a time.
WINDOW = 1 << 20
#: Characters of a short stretch.
SHORT = 50
#: Marks that end words and sentences.
MARKS = ".,;:!?"


def stretches(text: str) -> Iterator[list[str]]:
    """The stretches of a text, those of a long one in several lists."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + WINDOW)
        end = cut.start() + 1 if cut else len(text)
        yield STRETCHES.findall(text, start, end)
        start = end


class Recent(dict):
    """Results of ``compute`` by argument. Keeps the latest ones, between ``kept`` and twice as many."""

    def __init__(self, compute: Callable, kept: int):
        super().__init__()
        self.compute, self.kept, self.older = compute, kept, {}

    def __missing__(self, key):
        if len(self) >= self.kept:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


def merge_by_agenda(symbols: list[str], ranks: dict[str, int]) -> Iterator[str]:
    """``symbols`` after all merges. ``ranks`` orders the pieces by score, the best first; equal scores share a rank."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    agenda = [(ranks[pair], at, pair) for at in range(end - 1) if (pair := symbols[at] + symbols[at + 1]) in ranks]
    heapify(agenda)
    while agenda:
        _, at, pair = heappop(agenda)
        right = after[at]
        if right == end or not symbols[at] or symbols[at] + symbols[right] != pair:
            continue  # one side has been merged since
        symbols[at], symbols[right] = pair, ""
        after[at] = following = after[right]
        if following < end:
            before[following] = at
            if (new := pair + symbols[following]) in ranks:
                heappush(agenda, (ranks[new], at, new))
        if (previous := before[at]) >= 0 and (new := symbols[previous] + pair) in ranks:
            heappush(agenda, (ranks[new], previous, new))
    return filter(None, symbols)


def merge_word(symbols: list[str], ranks: dict[str, int]) -> list[str]:
    """The same for a short list, where a plain list of the ranks of all pairs is the faster agenda."""
    rank, never = ranks.get, len(ranks)
    agenda = [rank(left + right, never) for left, right in pairwise(symbols)]
    while agenda and (best := min(agenda)) < never:
        at = agenda.index(best)
        merged = symbols[at] + symbols.pop(at + 1)
        symbols[at] = merged
        del agenda[at]
        if at:
            agenda[at - 1] = rank(symbols[at - 1] + merged, never)
        if at < len(agenda):
            agenda[at] = rank(merged + symbols[at + 1], never)
    return symbols


class PieceCodec:
    """Encodes and decodes with the vocabulary in ``path``.

    Raises for vocabularies that merging alone can't reproduce: without byte pieces, with pieces that texts are
    searched for first, with unused pieces, or with pieces that run on into white space.
    """

    def __init__(self, path: str, kept: int = 450_000):
        self.library = library = SentencePieceProcessor(model_file=path)
        numbers = range(library.get_piece_size())
        self.bytes = [n for n in numbers if library.is_byte(n)]
        plain = [n for n in numbers if not (library.is_byte(n) or library.is_control(n) or library.is_unknown(n))]
        self.ids = {library.id_to_piece(n): n for n in plain}
        scores = {piece: library.get_score(n) for piece, n in self.ids.items()}
        places = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: places[score] for piece, score in scores.items()}
        if len(self.bytes) != 256 or any(library.is_unused(n) for n in plain) or any(map(CUT.search, self.ids)):
            raise ValueError(f"{path}: not a vocabulary of plain merges with byte pieces")
        self.marks_apart = not any(left.isalpha() and right in MARKS for piece in self.ids for left, right in pairwise(piece))
        self.known = Recent(self.merge, kept)

    def merge(self, stretch: str) -> tuple[int, ...]:
        """Ids of a stretch of normalised text. Marks after a word are looked up apart from it, if no piece holds both."""
        word = stretch.rstrip(MARKS)
        if self.marks_apart and word != stretch and word[-1:].isalpha():
            return self.known[word] + self.known[stretch[len(word):]]
        merge = merge_word if len(stretch) <= SHORT else merge_by_agenda
        merged = list(merge(list(stretch), self.ranks))
        try:
            return tuple([self.ids[s] for s in merged])
        except KeyError:
            return tuple(chain.from_iterable([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()] for s in merged))

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin or end."""
        parts = chain.from_iterable(stretches(self.library.normalize(text)))
        return list(chain.from_iterable(map(self.known.__getitem__, parts)))


@cache
def codec(path: str) -> PieceCodec:
    """The codec of a vocabulary file, once per process."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with their tokens: ``ids`` with the end id last, ``decoded`` text, and whether the library ``agrees``.

    The library encodes every text as well, and ``agrees`` tells whether its ids are the same. A null text counts as
    empty and has the end id alone. Texts are read whole, whatever their length. Repeated rows give repeated results and
    null ids stay; an empty table gives an empty result. Only ``doc_id`` is taken over from the other columns.
    ``vocabulary`` is a file that every worker can read.
    """
    fields = pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.string(), "agrees": pa.bool_()})

    @F.arrow_udf("ids array<int>, decoded string, agrees boolean")
    def encoded(texts: pa.Array) -> pa.Array:
        coder = codec(vocabulary)
        library, end = coder.library, [coder.library.eos_id()]
        ids, decoded, agrees = [], [], []
        for text in texts.to_pylist():
            ids.append(coder.encode(text) + end)
            decoded.append(library.decode(ids[-1]))
            agrees.append(library.encode(text, add_eos=True) == ids[-1])
        columns = [pa.array(ids, fields[0].type), pa.array(decoded, pa.string()), pa.array(agrees)]
        return pa.StructArray.from_arrays(columns, fields=list(fields))

    found = small_batches(docs).select("doc_id", encoded(F.coalesce("text", F.lit(""))).alias("_found"))
    return found.select("doc_id", "_found.*")


def encoding_report(encoded: DataFrame) -> DataFrame:
    """Length and digests of the ids and decoded texts of :func:`encode_texts`, to compare two runs or two libraries by."""
    digits = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
