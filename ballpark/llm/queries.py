"""The corpus operators over the tables of a folder, with production settings.

Each function takes ``(spark, folder)`` and returns a DataFrame. ``folder`` holds the Parquet tables ``documents``
(doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Vocabularies are read from the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm import exact_dedup, fingerprints, licenses, mixing, near_dedup, packing, piece_codec, quality, token_alignment, token_counts, url_filter, whitening
from ballpark.llm.tables import read_table

#: Which hosts and paths are allowed or blocked; the longest rule that fits decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary; by default the word-based one that sizes and sequences are measured with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column) -> Column:
    """Fold from 0 to 4 of a document; fold 0 is kept out of training."""
    return F.crc32(doc_id.cast("string")) % 5


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources, weighted 3, 1 and 2 in turn and half as large again, takes of each document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of up to 4096 tokens made of all documents."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays of all texts equal to it but for white space."""
    return exact_dedup.duplicate_report(read_table(spark, folder, "documents")).drop("print")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, tested on versions with the last third replaced."""
    return fingerprints.edit_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_dedup.near_duplicate_report(read_table(spark, folder, "documents")).drop("print")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document names."""
    return licenses.licence_report(read_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which are longer than 2048."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the documents takes no part in training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit_quality_model(docs, labels, fold(F.col("doc_id")) != 0)
    return quality.score_documents(docs, model).select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow each page, by rule or else by a learned score."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary overlap with those of a SentencePiece vocabulary in every document."""
    docs = read_table(spark, folder, "documents")
    return token_alignment.alignment_report(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a SentencePiece vocabulary and decoded again, as counts and digests."""
    return piece_codec.encoding_report(piece_codec.encode_texts(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the 32 directions in which they vary most, scaled to variance one."""
    return whitening.whitening_report(read_table(spark, folder, "embeddings"))
