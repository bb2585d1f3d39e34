"""Token counts by byte-pair merging, without producing tokens.

A word starts as a linked list of symbols. A heap holds the adjacent pairs that the vocabulary can merge; the
pair of lowest rank is merged, its neighbours form new pairs, and so on until no pair is left. Each merge
removes one symbol, so the count is the number of symbols minus the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.tables import small_batches
from ballpark.llm.vocabulary import Chunks, Spelling, chunks, load, plain_word


#: Room for a symbol number, and for a place in a word, in the integers of the heap.
SYMBOL, PLACE = 1 << 24, 1 << 32


def merge_table(model: dict) -> tuple[dict[str, int], dict[int, int]]:
    """Number of each symbol, and for each pair that can merge, its rank and the number of the outcome.

    A pair is ``left * SYMBOL + right`` and its entry ``rank * SYMBOL + outcome``: plain integers compare and hash fast.
    """
    numbers = model["vocab"]
    merges = {}
    for rank, merge in enumerate(model["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges[numbers[left] * SYMBOL + numbers[right]] = rank * SYMBOL + numbers[left + right]
    return numbers, merges


def tokens_left(symbols: list[int], merges: dict[int, int]) -> int:
    """Number of symbols once all merges are done, lowest rank first, leftmost first among equals."""
    end = left = len(symbols)
    find = merges.get
    heap = [entry * PLACE + at for at in range(end - 1) if (entry := find(symbols[at] * SYMBOL + symbols[at + 1]))]
    heapify(heap)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    while heap:
        entry, at = divmod(heappop(heap), PLACE)
        following = after[at]
        if following == end or symbols[at] < 0 or find(symbols[at] * SYMBOL + symbols[following]) != entry:
            continue  # one side has been merged since
        merged = entry % SYMBOL
        symbols[at], symbols[following] = merged, -1
        left -= 1
        following = after[at] = after[following]
        if following != end:
            before[following] = at
            if entry := find(merged * SYMBOL + symbols[following]):
                heappush(heap, entry * PLACE + at)
        previous = before[at]
        if previous >= 0 and (entry := find(symbols[previous] * SYMBOL + merged)):
            heappush(heap, entry * PLACE + previous)
    return left


@cache
def counter(path: str) -> Callable[[str], int]:
    """Function that counts the tokens of a text for the byte-pair vocabulary in ``path``, once per process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    numbers, merges = merge_table(spec["model"])
    suffix = spec["model"].get("end_of_word_suffix") or ""
    special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
    tokenizer = load(path)
    spelling = Spelling(tokenizer)

    def count_piece(piece: str) -> int:
        symbols = [*piece[:-1], piece[-1] + suffix]
        return tokens_left([numbers[s] for s in symbols if s in numbers], merges)

    def count_chunk(chunk: str) -> int:
        """Special tokens count one each, as the library reads them; the rest is normalised and split first."""
        if plain_word(chunk):
            return count_piece(chunk.translate(spelling))
        rest = special.split(chunk)
        pieces = (p for part in rest if part for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(part)))
        return len(rest) - 1 + sum(map(count_piece, pieces))

    counts = Chunks(count_chunk)
    return lambda text: sum(sum(map(counts.__getitem__, part)) for part in chunks(text))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """One row per document: ``n_bytes`` in UTF-8, ``n_tokens``, and whether they exceed ``limit``.

    Null and empty texts have 0 tokens. ``vocabulary`` is a file that every worker can read. Repeated
    rows give repeated results. An empty table gives an empty result.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = counter(vocabulary)
        return pd.Series([count(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = small_batches(docs).select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
