"""Which tokens of two vocabularies cover the same text.

The tokens of a text form a matrix A of tokens by bytes, with an entry for each byte that a token covers, and
those of the other vocabulary a matrix B. The entries of A times B transposed are the pairs of tokens that overlap.
Where tokens of both end at the same byte, they close a group; matrices of tokens by groups give in the same
way the pairs that share a group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballpark.llm.piece_codec import SPACE, codec, stretches
from ballpark.llm.tables import small_batches, written

#: Numbers of tokens, groups, linked tokens and tokens that share a group.
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
#: Stretches that are looked up at a time, and entries of a product that are formed at a time.
PART, ENTRIES = 1 << 17, 1 << 22
#: Room for an id of the second vocabulary in a pair of ids.
ROOM = 1 << 32


class Csr(NamedTuple):
    """Places of the entries of a sparse matrix: those of row r are ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_lengths(cls, lengths: np.ndarray) -> Csr:
        """Rows that cover so many columns each, one after another."""
        return cls(np.r_[0, np.cumsum(lengths)], np.arange(lengths.sum()))

    def transposed(self, width: int) -> Csr:
        """The matrix with its ``width`` columns as rows."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Csr(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=width))], rows[order])


def products(left: Csr, right: Csr) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the entries of ``left`` times ``right``, in order and some rows at a time.

    A row of the product is made of the rows of ``right`` that the entries of the row in ``left`` name.
    """
    sizes = np.diff(right.starts)[left.columns]
    made = np.r_[0, np.cumsum(sizes)][left.starts]
    first, rows = 0, len(left.starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(made, made[first] + ENTRIES, "right")) - 1)
        some = slice(left.starts[first], left.starts[last])
        counts = sizes[some]
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(left.starts[first:last + 1])), counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        column = right.columns[np.repeat(right.starts[left.columns[some]], counts) + inside]
        entries = row * ROOM + column
        if (entries[1:] < entries[:-1]).any():
            entries.sort()
        entries = entries[np.r_[True, entries[1:] != entries[:-1]]] if len(entries) else entries
        yield entries // ROOM, entries % ROOM
        first = last


def gathered(matrix: Csr, rows: np.ndarray) -> np.ndarray:
    """Places of the entries of some rows of a matrix, one row after another."""
    counts = matrix.starts[rows + 1] - matrix.starts[rows]
    return np.arange(counts.sum()) + np.repeat(matrix.starts[rows] - np.cumsum(counts) + counts, counts)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary with those of a SentencePiece vocabulary.

    Neither vocabulary joins text across the stretches that white space starts. So each different stretch is aligned once and a
    row number remembered: ``numbers`` holds its tokens of both, groups, links and links within groups, ``listed`` its groups
    as text, and ``links`` its linked pairs of ids. Everything is forgotten when more than ``kept`` stretches are known.
    """

    def __init__(self, byte_level: str, pieces: str, kept: int = 400_000):
        self.tokenizer = Tokenizer.from_file(byte_level)
        self.tokenizer.encode_special_tokens = True
        self.codec = codec(pieces)
        names = {number: name for name, number in self.tokenizer.get_vocab().items()}
        self.bytes_a = np.array([len(names.get(n, "")) for n in range(max(names) + 1)])
        self.bytes_b = np.ones(self.codec.library.get_piece_size(), np.int64)
        for piece, number in self.codec.ids.items():
            self.bytes_b[number] = len(piece.replace(SPACE, " ").encode())
        self.written_a = np.array([f"{n}{end}" for n in range(len(self.bytes_a)) for end in ",|"], object)
        self.written_b = np.array([f"{n}{end}" for n in range(len(self.bytes_b)) for end in ",;"], object)
        self.kept = kept
        self.forget()

    def forget(self) -> None:
        """Start anew without known stretches."""
        self.known: dict[str, int] = {}
        self.listed: list[str] = []
        self.numbers, self.links = np.zeros((0, 5), np.int64), Csr(np.zeros(1, np.int64), np.zeros(0, np.int64))

    def encode(self, texts: list[str]) -> list[list[list[int]]]:
        """Ids of each stretch in both vocabularies."""
        a = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        plain = [s[1:] for s in texts if s[0] == " " and len(s) > 1]  # the library puts the space back
        found = iter(self.codec.library.encode(plain, num_threads=1))
        return [a, [next(found) if s[0] == " " and len(s) > 1 else self.codec.merge(s.replace(" ", SPACE)) for s in texts]]

    def learn(self, texts: list[str]) -> None:
        """Align stretches that are not known yet, all in one product."""
        sides = self.encode(texts)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in sides)
        end_a, end_b = (np.cumsum(np.fromiter(map(len, side), np.int64)) for side in sides)
        covered_a, covered_b = Csr.of_lengths(self.bytes_a[a]), Csr.of_lengths(self.bytes_b[b])
        ends = np.intersect1d(covered_a.starts[1:], covered_b.starts[1:], assume_unique=True)
        group_a, group_b = (np.searchsorted(ends, covered.starts[1:]) for covered in (covered_a, covered_b))
        of_a, of_b = (Csr(np.arange(len(group) + 1), group) for group in (group_a, group_b))
        in_a, in_b = of_a.transposed(len(ends)), of_b.transposed(len(ends))
        words = np.empty(len(a) + len(b), object)  # tokens of a group stand together, those of the first vocabulary first
        words[np.arange(len(a)) + in_b.starts[group_a]] = self.written_a[2 * a + np.r_[group_a[1:] != group_a[:-1], True]]
        words[np.arange(len(b)) + in_a.starts[group_b + 1]] = self.written_b[2 * b + np.r_[group_b[1:] != group_b[:-1], True]]

        stretch_of_a, count = np.repeat(np.arange(len(texts)), np.diff(end_a, prepend=0)), len(texts)
        linked, shared, pairs = np.zeros(count, np.int64), np.zeros(count, np.int64), [self.links.columns]
        for row, column in products(covered_a, covered_b.transposed(len(covered_b.columns))):
            pairs.append(a[row] * ROOM + b[column])
            linked += np.bincount(stretch_of_a[row], minlength=count)
        for row, _ in products(of_a, in_b):
            shared += np.bincount(stretch_of_a[row], minlength=count)
        numbers = [np.diff(end_a, prepend=0), np.diff(end_b, prepend=0), np.diff(group_a[end_a - 1] + 1, prepend=0), linked, shared]
        self.numbers = np.concatenate([self.numbers, np.stack(numbers, axis=1)])
        self.links = Csr(np.r_[self.links.starts, self.links.starts[-1] + np.cumsum(linked)], np.concatenate(pairs))
        stops = (end_a + end_b).tolist()
        self.listed += ["".join(words[start:stop]) for start, stop in zip([0, *stops], stops, strict=False)]
        self.known.update(zip(texts, range(len(self.known), len(self.known) + count), strict=True))

    def align(self, texts: list[str]) -> list[dict]:
        """For each text its numbers, its groups as text, and its linked pairs of ids with how often each is linked."""
        found = [Alignment() for _ in texts]
        waiting, size = [], 0
        for text, result in zip(texts, found, strict=True):
            if self.codec.library.normalize(text).replace(SPACE, " ") != f" {text}":
                continue
            for part in stretches(f" {text}"):
                waiting.append((part, result))
                size += len(part)
                if size > PART:
                    self.add(waiting)
                    waiting, size = [], 0
        self.add(waiting)
        return [result.row() for result in found]

    def add(self, waiting: list[tuple[list[str], Alignment]]) -> None:
        """Add parts of texts to the alignments of these texts."""
        if len(self.known) > self.kept:
            self.forget()
        if new := [s for s in dict.fromkeys(chain.from_iterable(part for part, _ in waiting)) if s not in self.known]:
            self.learn(new)
        for part, result in waiting:
            rows = [self.known[s] for s in part]
            result.groups += [self.listed[row] for row in rows]
            rows = np.array(rows)
            result.numbers = result.numbers + self.numbers[rows].sum(axis=0)
            result.links.append(np.unique(self.links.columns[gathered(self.links, rows)], return_counts=True))


class Alignment:
    """The alignment of one text, gathered part by part."""

    def __init__(self):
        self.numbers, self.groups, self.links = np.zeros(5, np.int64), [], [(np.zeros(0, np.int64),) * 2]

    def row(self) -> dict:
        """The alignment as a row of the result."""
        pairs, times = self.links[-1]
        if len(self.links) > 2:
            pairs, places = np.unique(np.concatenate([p for p, _ in self.links]), return_inverse=True)
            times = np.bincount(places, np.concatenate([t for _, t in self.links])).astype(np.int64)
        return dict(zip(NUMBERS, self.numbers.tolist(), strict=True)) | {"groups": "".join(self.groups)[:-1], "pairs": pairs, "times": times}


@cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of two vocabulary files, once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per document with the aligned tokens of its text, after one space.

    ``byte_level`` and ``pieces`` are vocabulary files that every worker can read. ``n_a`` and ``n_b`` count the tokens,
    ``n_groups`` the groups, ``n_links`` the pairs of tokens that overlap and ``n_shared`` those in one group. ``groups``
    lists the ids of each group as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of ids once, as the first
    times 2^32 plus the second, and ``times`` how often it is linked.

    Null and empty texts have no tokens, nor have texts that a vocabulary doesn't spell as they are, such as those with
    the character that stands for a space in pieces. Repeated rows give repeated results and null ids stay; an empty
    table gives an empty result.
    """
    fields = dict.fromkeys(NUMBERS, pa.int64()) | {"groups": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}
    declared = ", ".join(f"{name} long" for name in NUMBERS) + ", groups string, pairs array<long>, times array<long>"

    @F.arrow_udf(declared)
    def aligned(texts: pa.Array) -> pa.Array:
        return pa.array(aligner(byte_level, pieces).align(texts.to_pylist()), pa.struct(list(fields.items())))

    return small_batches(docs).select("doc_id", aligned(F.coalesce("text", F.lit(""))).alias("_found")).select("doc_id", "_found.*")


def alignment_report(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The numbers of :func:`align_tokens` and how common the links of each document are.

    A pair of ids counts once for each document that holds it linked. ``count_sum`` adds the counts of a document's links.
    ``n_best`` says how many of its links have the highest count that their first id has with any other, ties included.
    ``groups_sha256`` is the digest of the groups, empty without tokens. Other cases are as in :func:`align_tokens`.

    Counts are combined before the shuffle. They are joined to the links by sorting both, since different pairs grow with
    the corpus; a pair that very many documents hold is split over several tasks.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(docs, byte_level, pieces)
    rows = written(aligned.select("*", digest, F.monotonically_increasing_id().alias("row")).drop("groups"), "aligned_tokens")
    pairs = written(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "linked_ids")
    first = F.shiftright("pair", 32).alias("first")
    highest = pairs.groupBy(first).agg(F.max("docs").alias("highest"))
    rated = pairs.select("*", first).join(highest, "first").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(written(rated, "rated_links").hint("merge"), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("times")).alias("count_sum"))
    found = rows.drop("pairs", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")
