"""Corpus operators applied to whole tables of a folder.

Each function takes a session and the folder that holds ``documents`` and its
companion tables (one ``<name>.parquet`` each) and returns the full result.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.llm import context_tree, decontamination, language, near_duplicates, neighbours, packing, pseudonyms, sharding, simhash, token_counts, toxicity
from reelsight.tables import read_table

PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table."""
    return corpus_table(spark, folder, "documents")


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table; also lets Python workers import this package where it is not installed."""
    paths = spark.sparkContext.environment
    if PACKAGE_FOLDER not in paths.get("PYTHONPATH", "").split(os.pathsep):
        paths["PYTHONPATH"] = os.pathsep.join(filter(None, [paths.get("PYTHONPATH"), PACKAGE_FOLDER]))
    return read_table(spark, folder, name)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret of the pseudonyms; without one they are stable but can be recomputed by anyone."""
    return os.environ.get("PSEUDONYM_KEY", "reelsight")


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and exact token count of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4,096 tokens, with a checksum of its ids."""
    return packed(documents(spark, folder))


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, numbered within their shard."""
    placed = sharding.shard_by_bytes(documents(spark, folder), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also with replaced words."""
    return decontamination.contaminated_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal values replaced by pseudonyms, keyed by the secret in ``PSEUDONYM_KEY``."""
    return pseudonyms.pseudonymized(documents(spark, folder), pseudonym_key()).select("doc_id", "text")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of training; decided by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language mixture of every document, learned from two thirds of them."""
    docs = documents(spark, folder)
    names, table = language.train_languages(docs.where(~held_out(3, 1)))
    found = language.identify_languages(docs, names, table)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "languages")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen four fifths of the labels."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    model = toxicity.train_toxicity(docs.where(~held_out(5, 0)), labels)
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of those that differ in at most four bits."""
    return simhash.simhash_duplicates(documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth one, by inner product."""
    vectors = corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def text_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text under a byte model and under word frequencies, learned from nine tenths."""
    scores = context_tree.score_texts(documents(spark, folder), ~held_out(10, 0))
    return scores.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
