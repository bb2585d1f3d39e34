"""Near duplicates by SimHash fingerprints.

A fingerprint is cut into blocks of bits. Two fingerprints that differ in at most ``distance`` bits agree
on all but that many blocks, so both appear under the key made of the blocks they share.
Fingerprints are joined on such keys and compared there. Equal fingerprints are
combined first, and a key reports one link per member instead of all pairs, so
large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.components import components
from ballpark.llm.tables import keep_one_of_each, row_print, small_batches, written

BITS = 64
#: Shingles hashed at a time, to bound memory on very long texts.
CHUNK = 1 << 16
#: Different fingerprints under one key above which they are cut into blocks again.
MANY = 2000


def simhash(text: str | None, width: int) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all shingles of ``width`` words.

    Words stand between ASCII white space and A-Z are lower-cased. A text of fewer words is one shingle;
    a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.dtype("<u8"), len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return simhashes(text)


def block_masks(distance: int, spare: int = 3) -> list[int]:
    """Bit masks of every choice of ``spare`` blocks out of ``distance + spare`` even blocks."""
    edges = np.linspace(0, BITS, distance + spare + 1).round().astype(int).tolist()
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:], strict=False)]
    signed = (sum(chosen) for chosen in combinations(blocks, spare))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in signed]


def linked_in(ids: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints within ``distance`` bits: one per member, not one per pair."""
    left = np.arange(len(ids))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        first = ids[queue[0]]
        while queue and len(left):
            near = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= distance
            found, left = left[near], left[~near]
            queue.extend(found)
            yield from zip(repeat(first), ids[found], strict=False)


def links_by_blocks(ids: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for very many fingerprints, as arrays and with some links more.

    They are cut into blocks once more, made of the bits in which they differ, and compared with those that share blocks.
    """
    bits = [1 << bit for bit in range(BITS) if int(np.bitwise_or.reduce(prints ^ prints[0])) >> bit & 1]
    blocks = [sum(bits[n::distance + 3]) for n in range(distance + 3)]
    for mask in map(sum, combinations(blocks, 3)):
        keys = prints & np.uint64(mask)
        order = np.argsort(keys)
        keys, values, names = keys[order], prints[order], ids[order]
        at, ahead = np.arange(len(keys)), 1
        while len(at := at[:np.searchsorted(at, len(keys) - ahead)]) and len(at := at[keys[at] == keys[at + ahead]]):
            near = at[np.bitwise_count(values[at] ^ values[at + ahead]) <= distance]
            yield names[near], names[near + ahead]
            ahead += 1


def links(prints: DataFrame, distance: int, spare: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints ``(id, print)``.

    More ``spare`` blocks make longer keys with fewer chance meetings, at more rows per fingerprint:
    3 suits up to some billion fingerprints, 4 or 5 more.
    """
    keys = [F.struct(F.lit(n).alias("n"), F.col("print").bitwiseAND(F.lit(mask)).alias("key")) for n, mask in enumerate(block_masks(distance, spare))]
    keyed = prints.select("id", "print", F.explode(F.array(*keys)).alias("at")).select("at.n", "at.key", "id", "print")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the last key, which may go on in the next batch
        for batch in batches:
            if held and (batch[["n", "key"]].iloc[[0, -1]].to_numpy() == held[0][["n", "key"]].iloc[0].to_numpy()).all():
                held.append(batch)
                continue
            rows = pd.concat([*held, batch], ignore_index=True)
            n, key = rows["n"].to_numpy(), rows["key"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (n[1:] != n[:-1]) | (key[1:] != key[:-1])])
            yield from found(rows, starts)
            held = [rows.iloc[starts[-1]:]]
        if held:
            rows = pd.concat(held, ignore_index=True)
            yield from found(rows, np.array([0, len(rows)]))

    def found(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        ids, values = rows["id"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
        sizes, pairs = np.diff(starts), []
        for i in np.flatnonzero(sizes > 1):
            group = slice(starts[i], starts[i + 1])
            if sizes[i] > MANY:
                yield from (pd.DataFrame({"a": a, "b": b}) for a, b in links_by_blocks(ids[group], values[group], distance))
            else:
                pairs.extend(linked_in(ids[group], values[group], distance))
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return keyed.repartition("n", "key").sortWithinPartitions("n", "key").mapInPandas(compare, "a long, b long")


def near_duplicate_report(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and a component is
    all that links reach; its id is the smallest ``doc_id`` in it. Texts without words have fingerprint zero and
    are linked like any other. Rows with a null id get a fingerprint and the component of the other rows with
    that fingerprint, or null if there are none. An empty table gives an empty result.
    """
    identity = row_print(F.col("doc_id"), F.col("text"))
    rows = written(small_batches(docs).select("doc_id", identity.alias("print"), fingerprint(F.col("text"), width).alias("simhash")), "simhashes")
    classes = written(rows.where("doc_id is not null").groupBy("simhash").agg(F.min("doc_id").alias("id")), "simhash_classes")
    found = components(links(classes.select("id", F.col("simhash").alias("print")), distance))
    labels = classes.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("simhash").alias("_simhash"), F.coalesce("component", "id").alias("component_id"))
    labels = written(labels, "simhash_components")
    return rows.join(labels, F.col("simhash") == F.col("_simhash"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", "print")


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each component, all columns kept.

    Rows without an id are kept unless their fingerprint belongs to a component. Other cases are as in
    :func:`near_duplicate_report`.
    """
    report = near_duplicate_report(docs, width, distance)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return keep_one_of_each(docs, report.select("doc_id", "print", kept.alias("kept")))
