"""Packing documents into training sequences of fixed length.

Documents are laid end to end in their order and cut into windows. A cut may fall at the end of a document, at
the end of a sentence for a small penalty, or inside a sentence longer than a window for a larger one. Dynamic programming
finds the cuts with the least padding plus penalties. The best start of a window is the least of
a sliding range, which a monotone queue keeps at hand, so each possible cut costs constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from struct import pack as packed
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from ballpark.llm.tables import small_batches
from ballpark.llm.vocabulary import Chunks, Spelling, chunks, load, plain_word

#: Cost of a cut in tokens of padding: at the end of a sentence, and inside one.
SENTENCE, INSIDE = 4.0, 16.0
#: Distance of the cuts that are considered inside a sentence longer than a window.
INSIDE_STEP = 64
#: Windows planned at a time.
BLOCK = 64
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


@cache
def encoder(path: str):
    """Function from text to an array of token ids, and which ids end a sentence; once per process."""
    tokenizer = load(path)
    merge, spelling = tokenizer.model.tokenize, Spelling(tokenizer)

    def chunk_ids(chunk: str) -> bytes:
        found = [token.id for token in merge(chunk.translate(spelling))] if plain_word(chunk) else tokenizer.encode(chunk, add_special_tokens=False).ids
        return packed(f"<{len(found)}I", *found)

    ids = Chunks(chunk_ids)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        ends[number] = token.removesuffix("</w>").endswith((".", "!", "?"))
    return lambda text: b"".join(b"".join(map(ids.__getitem__, part)) for part in chunks(text)), ends


def possible_cuts(ids: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a document where a window of ``size`` may end, and what a cut there costs; the last is its end."""
    cuts = np.flatnonzero(ends[ids]) + 1
    cuts = np.append(cuts[cuts < len(ids)], len(ids))
    costs = np.full(len(cuts), SENTENCE)
    costs[-1] = 0
    gaps = np.diff(cuts, prepend=0)
    if gaps.max() > size:
        step = min(INSIDE_STEP, size)
        more = np.concatenate([np.arange(cut - gap + step, cut, step) for cut, gap in zip(cuts, gaps, strict=True) if gap > size])
        order = np.argsort(both := np.append(cuts, more), kind="stable")
        return both[order], np.append(costs, np.full(len(more), INSIDE))[order]
    return cuts, costs


def best_cuts(start: int, cuts: list[int], costs: list[float], size: int) -> list[int]:
    """Cuts with the least padding plus costs, windows up to ``size``; less than a window is left after the last."""
    places, total, source = [start, *cuts], [0.0], [0]
    queue = deque([(float(start), 0)])  # least cost plus position first, positions ascending
    for n, (place, cost) in enumerate(zip(cuts, costs, strict=True), 1):
        while places[queue[0][1]] < place - size:
            queue.popleft()
        least, begin = queue[0]
        total.append(here := least + size - place + cost)
        source.append(begin)
        here += place
        while queue and queue[-1][0] >= here:
            queue.pop()
        queue.append((here, n))
    late = next(n for n, place in enumerate(places) if place > places[-1] - size)
    n = min(range(late, len(places)), key=total.__getitem__)
    chosen = []
    while n:
        chosen.append(places[n])
        n = source[n]
    return chosen[::-1]


def pack(docs: Iterable[tuple[int, np.ndarray]], ends: np.ndarray, size: int) -> Iterator[tuple]:
    """Pieces ``(doc_id, start, ids, doc_tokens, sequence, offset)`` of documents ``(doc_id, ids)``, in order."""
    held: deque[tuple[int, int, np.ndarray]] = deque()
    start = end = sequence = 0
    cuts: list[int] = []
    costs: list[float] = []

    def cut(places: list[int]) -> Iterator[tuple]:
        nonlocal start, sequence
        for place in places:
            begin = start
            while start < place:
                doc_id, at, ids = held[0]
                stop = min(place, at + len(ids))
                yield doc_id, start - at, ids[start - at:stop - at], len(ids), sequence, start - begin
                start = stop
                if stop == at + len(ids):
                    held.popleft()
            sequence += 1

    for doc_id, ids in docs:
        places, prices = possible_cuts(ids, ends, size)
        held.append((doc_id, end, ids))
        cuts += (places + end).tolist()
        costs += prices.tolist()
        end += len(ids)
        if end - start > BLOCK * size:
            yield from cut(best_cuts(start, cuts, costs, size))
            done = np.searchsorted(cuts, start, side="right")
            cuts, costs = cuts[done:], costs[done:]
    if cuts:
        yield from cut(best_cuts(start, cuts, costs, size))
        if start < end:
            yield from cut([end])


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of up to ``size`` tokens, one row per piece of a document.

    A document is its token ids and then ``end_id``; null and empty texts are that id alone. Every token lies in
    exactly one piece, pieces of a sequence follow each other without a gap, and documents keep the order they have in
    each partition of the input. ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit
    numbers. Repeated rows are packed each on their own. An empty table gives an empty result.
    """

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [id_type, *[pa.int64()] * (len(COLUMNS) - 1)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], COLUMNS)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ends = encoder(vocabulary)
        closing = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 36
        documents = ((i, np.frombuffer(encode(t.as_py() or "") + closing, "<u4")) for b in batches for i, t in zip(b["doc_id"].to_pylist(), b["text"], strict=True))
        rows = []
        for doc_id, start, ids, total, sequence, offset in pack(documents, ends, size):
            rows.append((doc_id, start, len(ids), crc32(ids), total, first + sequence, offset))
            if len(rows) == 10_000:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs).select("doc_id", "text").mapInArrow(
        pack_partition, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
