"""Document fingerprints from improbable features.

A feature is a window of 64 bytes. Its entropy is compared with how often that entropy occurs in the corpus: the rarer, the
better. Features that are the rarest of their neighbourhood for long enough are put into Bloom filters, a new
filter following when one is full. Edits change only the features they touch, so the filters of two
versions of a text still overlap, by a share that is corrected for chance.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.tables import small_batches

WINDOW = 64
#: Steps in which entropy is measured, and the step below which a window mostly repeats itself.
LEVELS, DULL = 1024, 384
#: A feature counts when it is the rarest of this many neighbourhoods out of 64.
POPULAR = 16
#: Bits of a filter, bits set per feature, and features in a filter.
FILTER, HASHES, FULL = 2048, 5, 160
PAD = 2 * WINDOW
#: Bytes looked at in one go, and texts put together before that.
STRETCH, TOGETHER = 1 << 16, 1 << 22
_POWERS = np.arange(WINDOW + 1)
SUMS = np.round(_POWERS * np.log2(np.maximum(_POWERS, 1)) * 4096).astype(np.int32)
GAINS = np.diff(SUMS, prepend=0).astype(np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``data``, from 0 (one byte repeated) to ``LEVELS - 1``.

    A window differs from the one before it by one byte leaving and one coming in. What that changes depends
    on how often these bytes occur within the window, which comparing the data with itself at each distance shows.
    """
    before, after = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        before[distance:] += same
        after[:-distance] += same
    first = SUMS[np.bincount(data[:WINDOW], minlength=256)].sum(dtype=np.int32)
    change = GAINS[before[WINDOW:]] - GAINS[after[:-WINDOW]]
    sums = np.concatenate([[first], first + np.cumsum(change, dtype=np.int32)])
    return ((SUMS[-1] - sums).astype(np.int64) * (LEVELS - 1) // SUMS[-1]).astype(np.int16)


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one array with room between them, the place of each, and where features may start.

    A text shorter than a window is one feature, filled up with zeros.
    """
    sizes = np.array([len(t) for t in texts])
    places = PAD + np.concatenate([[0], np.cumsum(sizes + PAD)[:-1]]).astype(np.int64)
    room = bytes(PAD)
    data = np.frombuffer(room + room.join(texts) + room, np.uint8)
    starts = np.zeros(len(data) + 1, np.int8)
    some = sizes > 0
    np.add.at(starts, places[some], 1)
    np.add.at(starts, (places + np.maximum(sizes - WINDOW + 1, 1))[some], -1)
    return data, places, np.cumsum(starts[:-1], dtype=np.int8).view(bool)


def stretches(data: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Entropy levels in pieces that overlap: where a piece begins, where its own part begins, and its levels."""
    for own in range(0, len(data), STRETCH):
        begin = max(0, own - PAD)
        part = data[begin:own + STRETCH + 2 * PAD]
        if len(part) > WINDOW:
            yield begin, own, entropy_levels(part)


def level_counts(texts: list[bytes]) -> np.ndarray:
    """Number of windows at each level of entropy."""
    data, _, allowed = laid_out(texts)
    counts = np.zeros(LEVELS, np.int64)
    for begin, own, levels in stretches(data):
        levels = levels[own - begin:][:STRETCH]
        counts += np.bincount(levels[allowed[own:own + len(levels)]], minlength=LEVELS)
    return counts


def ranking(counts: np.ndarray) -> np.ndarray:
    """Rank of each level: rare ones first, dull ones last in any case."""
    order = sorted(range(LEVELS), key=lambda level: (level < DULL, -level if level < DULL else int(counts[level]), level))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def rare_features(data: np.ndarray, allowed: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Starts of the features that are the rarest, leftmost among equals, of ``POPULAR`` neighbourhoods."""
    chosen = []
    for begin, own, levels in stretches(data):
        keys = np.where(allowed[begin:begin + len(levels)], ranks[levels], LEVELS) << 32 | np.arange(len(levels))
        width = 1
        while width < WINDOW:
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        rarest = keys & 0xFFFFFFFF
        votes = np.bincount(rarest[keys >> 32 < LEVELS], minlength=len(levels))
        found = np.flatnonzero(votes >= POPULAR) + begin
        chosen.append(found[(found >= own) & (found < own + STRETCH)])
    return np.concatenate(chosen) if chosen else np.zeros(0, np.int64)


def feature_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of each feature."""
    words = data[starts[:, None] + np.arange(WINDOW)].view("<u8")
    value = np.full(len(starts), 0x9E3779B97F4A7C15, np.uint64)
    for column in words.T:
        value = (value ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(29)
    return value


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chain of filters of each text, as an array of filters by bytes; no filters for an empty text."""
    data, places, allowed = laid_out(texts)
    starts = rare_features(data, allowed, ranks)
    owners = np.searchsorted(places, starts, side="right") - 1
    hashes = feature_hashes(data, starts)
    _, once = np.unique(hashes * np.uint64(2 * len(texts) + 1) + owners.astype(np.uint64), return_index=True)
    once.sort()
    owners, hashes = owners[once], hashes[once]
    counts = np.bincount(owners, minlength=len(texts))
    chains = -(-counts // FULL)
    first_filter = np.concatenate([[0], np.cumsum(chains)])
    number = np.arange(len(owners)) - np.concatenate([[0], np.cumsum(counts)])[owners]
    bits = np.zeros(first_filter[-1] * FILTER, np.uint8)
    base = (first_filter[owners] + number // FULL) * FILTER
    for n in range(HASHES):
        bits[base + (hashes >> np.uint64(11 * n + 9)).astype(np.int64) % FILTER] = 1
    filters = np.packbits(bits).reshape(-1, FILTER // 8)
    return [filters[a:b] for a, b in zip(first_filter, first_filter[1:], strict=False)]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Overlap of two chains from 0 to 1, each filter of the shorter chain against its best match.

    An overlap no larger than chance gives counts as 0. Two empty chains are alike, an empty and a filled one are not.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) > len(other) or len(one) == len(other) and one.tobytes() > other.tobytes():
        one, other = other, one
    sizes = np.bitwise_count(other).sum(axis=1, dtype=np.int64)
    total = weight = 0.0
    for own in one:
        size = int(np.bitwise_count(own).sum(dtype=np.int64))
        chance = size * sizes / FILTER
        shared = np.bitwise_count(other & own).sum(axis=1, dtype=np.int64)
        total += size * float(np.clip((shared - chance) / (np.minimum(size, sizes) - chance), 0, 1).max())
        weight += size
    return total / weight


def grouped(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in runs of about ``TOGETHER`` bytes, to bound memory."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size > TOGETHER:
            yield run
            run, size = [], 0
    if run:
        yield run


def fit_ranking(docs: DataFrame) -> np.ndarray:
    """Ranking of the entropy levels by how often they occur in all of ``docs``; reuse it to compare later texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for run in grouped([t.encode("utf-8", "surrogatepass") for t in batch["text"] if t]):
                counts += level_counts(run)
        yield pd.DataFrame({"level": np.arange(LEVELS), "windows": counts})

    table = small_batches(docs).select("text").mapInPandas(count, "level int, windows long").groupBy("level").agg(F.sum("windows").alias("windows")).toPandas()
    counts = np.zeros(LEVELS, np.int64)
    counts[table["level"]] = table["windows"]
    return ranking(counts)


def in_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` by descending id, each partition followed by the row that comes next (``extra``). ``absent`` marks null ids.

    Ids alone are sorted first to find where partitions begin. Texts then move once. The last
    partition is followed by the very first row. Null ids come last.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.where("doc_id is not null").select("doc_id").repartitionByRange(parts, F.desc("doc_id"))
    tops = np.sort(np.array([row[1] for row in ids.groupBy(F.spark_partition_id()).agg(F.max("doc_id")).collect()], np.int64))[::-1]
    last = max(len(tops) - 1, 0)

    @F.pandas_udf("array<int>")
    def partitions(doc_ids: pd.Series, missing: pd.Series) -> pd.Series:
        """Number of the partition, and of the one before it for a row that begins a partition."""
        absent, values = missing.to_numpy(bool), doc_ids.to_numpy(np.int64)
        own = np.where(absent, last, np.searchsorted(-tops, -values, side="right") - 1)
        begins = ~absent & (tops[own] == values) if len(tops) else np.zeros(len(values), bool)
        return pd.Series([[o, (o - 1) % (last + 1)] if b else [o] for o, b in zip(own.tolist(), begins, strict=True)], dtype=object)

    known = F.coalesce("doc_id", F.lit(0)), F.isnull("doc_id")  # pandas would turn ids next to nulls into fractions
    spread = docs.select("doc_id", "text", F.posexplode(partitions(*known)).alias("extra", "part"))
    ordered = spread.repartitionById(last + 1, "part").sortWithinPartitions("extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return ordered.select(known[0].alias("doc_id"), known[1].alias("absent"), "text", "extra")


def edit_report(docs: DataFrame, ranks: np.ndarray | None = None) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike they are.

    The last third of the edited text comes from the start of the next document by descending ``doc_id``; the
    last document is followed by the first. ``near_edited`` and ``near_next`` compare a document with its edited version
    and with the next document. Null counts as empty text; its fingerprint is an empty string. Rows with the same id follow each
    other, and rows without an id come last and keep their null. A single document is its own next. An empty table gives an empty result.
    """
    ranks = fit_ranking(docs) if ranks is None else ranks

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = first = None
        for batch in batches:
            ids = [None if absent else doc_id for doc_id, absent in zip(batch["doc_id"].tolist(), batch["absent"], strict=True)]
            texts = [t or "" for t in batch["text"]]
            rows = list(zip(ids, texts, batch["extra"], strict=True))
            if waiting is not None:
                rows.insert(0, waiting)
            first, waiting = first or rows[0], rows[-1]
            for start in range(0, len(rows) - 1, 500):
                yield compared(rows[start:start + 501])
        if waiting is not None and not waiting[2]:  # no row has an id, so none followed
            yield compared([waiting, first])

    def compared(rows: list) -> pd.DataFrame:
        texts = [text for _, text, _ in rows]
        edited = [text[:len(text) - len(text) // 3] + following[:len(text) // 3] for text, following in zip(texts, texts[1:], strict=False)]
        data = [t.encode("utf-8", "surrogatepass") for t in [*texts, *edited]]
        prints = [p for run in grouped(data) for p in fingerprints(run, ranks)]
        out = []
        for n, (doc_id, text, extra) in enumerate(rows[:-1]):
            if not extra:
                own, changed = prints[n], prints[len(rows) + n]
                out.append((doc_id, len(text), sha256(data[len(rows) + n]).hexdigest(), b64encode(own.tobytes()).decode(), b64encode(changed.tobytes()).decode(),
                            likeness(own, changed), likeness(own, prints[n + 1])))
        found = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        return found.assign(doc_id=pd.array([row[0] for row in out], "Int64"))

    return in_order(small_batches(docs)).mapInPandas(compare, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                                      "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
