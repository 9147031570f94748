"""The corpus operators applied to whole tables: each job takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import (alignment, chat, exact, language, licenses, lines, ngrams, packing, pieces, quality, search, toxicity,
               vectors)
from .columns import fold_of, text_of

SEQUENCE_TOKENS = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which copy of each document text stays."""
    return exact.duplicate_groups(_documents(spark, root)).drop("row")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of the turns and of the learned text."""
    formatted = chat.format_conversations(turns)
    read = formatted.select("*", chat.parse(F.col("formatted")).alias("turns"), chat.learned_text().alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is kept out of training."""
    docs = _documents(spark, root)
    held_out = fold_of("doc_id", 4) == 2
    predict = language.predictor(language.fit(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document lies in sequences of 4096 tokens, with checksums of the token ids."""
    definition = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    packed = packing.pack(packing.cut(_documents(spark, root), definition, SEQUENCE_TOKENS, special=True), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    measured = materialize(_documents(spark, root).select(
        "doc_id", quality.text_measures(F.col("text")).alias("measures")))
    value = quality.quality_of("measures", quality.posteriors(measured, "measures"))
    rows = measured.select("doc_id", "measures.*", value.alias("quality"), (value >= 0.5).alias("kept"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*first, *(name for name in rows.columns if name not in first))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licenses.find_licenses(_documents(spark, root))


def piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to merge-model pieces and decoded again, as counts and digests."""
    coded = pieces.round_trip(tokenizer_file("piece_bpe_32k.model", tokenizers), text_of("text"))
    return _documents(spark, root).select("doc_id", coded.alias("coded")).select(
        "doc_id", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them is kept out of training."""
    docs, labels = _documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    score = toxicity.scorer(toxicity.fit(docs, labels.filter(fold_of("doc_id", 5) != 0)))
    return docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), score(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: word trigrams, Jaccard index 0.9 or more."""
    return ngrams.link_documents(_documents(spark, root)).drop("row")


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = _documents(spark, root)
    return lines.drop_lines(docs, lines.repeated_lines(docs))


def item_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best documents for every benchmark item, by a ranking of their common terms."""
    return search.rank_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a merge model line up in every document."""
    proto = tokenizer_file("piece_bpe_32k.model", tokenizers)
    aligned = alignment.align_documents(_documents(spark, root), tokenizer_file("byte_bpe_50k.json", tokenizers).decode(), proto)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.count_links(stored, alignment.vocabulary_size(proto)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the largest inner product."""
    return vectors.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
