"""Encoding, alignment and whitening against the libraries and brute force on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ballpark.llm import piece_codec, token_alignment, whitening

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
#: Odd parts that made-up texts are put together from: white space of all kinds, marks, bytes, special tokens, other scripts.
PARTS = ["a", "the", " the", " ", "  ", "\n", "\t", "\r", "\r\n", ";", ");", "{", "!", ".", ".com", "'s", "12", "é", "é", "漢字", "🎉", "\x00", "\x1c", "\x1f",
         "\x85", "\xa0", "　", "​", "▁", "<s>", "</s>", "<0x41>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    made = ["".join(pick.choices(PARTS, k=pick.randint(1, 14))) for _ in range(3000)]
    return [None, "", " ", *made, made[0], "the end, " * 30_000, "ab" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a repeated row, a row without an id, and extra columns that the operators name too."""
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"ids": F.lit(1), "row": F.lit("x"), "pairs": F.lit(None).cast("int")})


def test_ids_are_those_of_the_library(docs, texts):
    library = SentencePieceProcessor(model_file=PIECES)
    encoded = piece_codec.encode_texts(docs, PIECES)
    got = encoded.collect()
    assert len(got) == len(texts) + 2 and all(r.agrees for r in got)
    for row in got:
        ids = library.encode("no id" if row.doc_id is None else texts[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)
    digests = {r.doc_id: r for r in piece_codec.encoding_report(encoded).collect()}
    assert digests[1].n_tokens == 1 and digests[1].ids_sha256 == hashlib.sha256(b"2").hexdigest()
    assert digests[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_merging_takes_the_best_pair_first_and_the_leftmost_of_equals():
    ranks = {"bc": 0, "ab": 1, "aa": 2, "aaa": 3}
    for merge in (piece_codec.merge_by_agenda, piece_codec.merge_word):
        assert list(merge(list("abc"), ranks)) == ["a", "bc"]
        assert list(merge(list("aaaaa"), ranks)) == ["aa", "aaa"]
        assert list(merge([], ranks)) == []


def plain_alignment(text, tokenizer, library, names):
    """Groups as text and linked pairs of ids, by comparing the byte ranges of all tokens."""
    a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = library.encode(text or "")
    spelled = [bytes([int(library.id_to_piece(i)[3:-1], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(spelled) != f" {text}".encode():
        return 0, 0, "", Counter()
    end_a, end_b = np.cumsum([len(names[i]) for i in a]).tolist(), np.cumsum([len(s) for s in spelled]).tolist()
    span_a, span_b = list(zip([0, *end_a], end_a, strict=False)), list(zip([0, *end_b], end_b, strict=False))
    links = Counter((a[i], b[j]) for i, x in enumerate(span_a) for j, y in enumerate(span_b) if x[0] < y[1] and y[0] < x[1])
    groups, start = [], 0
    for end in sorted(set(end_a) & set(end_b)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end) for ids, ends in ((a, end_a), (b, end_b))))
        start = end
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_comparing_all_byte_ranges(spark, texts):
    tokenizer, library = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    names = {number: name for name, number in tokenizer.get_vocab().items()}
    rows = [*enumerate(texts[:800]), (3, texts[3]), (None, "no id")]
    expected = [(i, *plain_alignment(t, tokenizer, library, names)) for i, t in rows]
    held = Counter(pair for *_, links in expected for pair in links)
    highest = defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    wanted = [(i, n_a, n_b, groups.count("|"), links.total(), sum(t for p, t in links.items() if held[p] == highest[p[0]]),
               sum(t * held[p] for p, t in links.items()), hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, n_a, n_b, groups, links in expected]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit("x"), "pairs": F.lit(1)})
    got = token_alignment.alignment_report(docs, BYTES, PIECES).drop("n_shared").collect()
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_long_texts_align_part_by_part(texts):
    aligner = token_alignment.Aligner(BYTES, PIECES, kept=10)
    long = aligner.align([texts[-2] * 5, "the end", texts[-1]])
    short = aligner.align(["the end, the end, "])[0]
    assert list(long[0]["pairs"]) == list(short["pairs"]) and len(long[1]["pairs"]) == 2
    assert long[0]["times"].max() == 150_000 and long[2]["n_links"] >= long[2]["n_a"]


def test_tokens_of_one_group_are_linked_by_matrices_of_groups():
    rows = token_alignment.Csr(np.array([0, 2, 2, 3]), np.array([0, 2, 1]))
    columns = token_alignment.Csr(np.array([0, 1, 3, 4]), np.array([1, 0, 1, 1]))
    found = [np.concatenate(part).tolist() for part in zip(*token_alignment.products(rows, columns), strict=True)]
    assert found == [[0, 2, 2], [1, 0, 1]]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (piece_codec.encode_texts(none, PIECES), token_alignment.alignment_report(none, BYTES, PIECES), whitening.whitening_report(vectors)):
        assert result.count() == 0


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(400, 6)) * [9, 5, 3, 1, 0.3, 0] + draw.normal(size=(400, 1)) * [1, 1, 0, 0, 0, 0]).tolist()  # the last entry never varies
    odd = [None, [], [1.0], [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [*enumerate(vectors + odd), (0, vectors[0]), (None, vectors[1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit("x"))
    got = whitening.whitening_report(frame, most=4).collect()

    used = vectors + [vectors[0], vectors[1]]
    whole = np.floor(64 * np.array(used)).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    centred = (n * whole - sums) / n
    sizes, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(sizes[::-1][:4])
    assert len(got) == 4 * n
    found = {(r.vec_id, r.component): r for r in got}
    for component in range(4):
        mine = np.array([found[i, component + 1].whitened for i in range(400)])
        theirs = expected[:400, component]
        assert np.allclose(mine * np.sign(mine[0] * theirs[0]), theirs, atol=1e-9)
        assert found[0, component + 1].explained == pytest.approx(sizes[::-1][component] / sizes.sum(), rel=1e-9)
    assert all(r.deviation == ((n * whole[r.vec_id] - sums) ** 2).sum() and r.n == n and r.identity_error < 1e-9 for r in got if r.vec_id is not None)
    assert {r.component for r in whitening.whitening_report(frame).collect()} == {1, 2, 3, 4, 5}


def test_vectors_that_never_vary_have_no_directions(spark):
    same = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitening_report(same).count() == 0
    assert [int(r.deviation) for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [0, 0]
