"""A corpus from raw documents to training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the companion tables, and returns what goes on: all but the last return
the columns of ``documents``.  ``run`` writes every result as Parquet to the shared
checkpoint folder and hands it, read again, to the next stage, so a lost executor
never costs more than one stage.  Few documents are dropped as copies or leaks, so
only those that may be among them are shuffled with their texts.

Null, empty and blank texts leave in the first stage; rows that repeat an id leave in
the second at the latest.  An empty table stays empty all the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.llm import decontamination, language, near_duplicates, pseudonyms, queries
from reelsight.llm.sieve import sieved
from reelsight.session import new_workspace
from reelsight.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that read mostly like random letters; correct ``lang``."""
    names, table = language.train_languages(docs)
    found = language.identify_languages(docs, names, table).where("lang_pred <> 'und' and noise <= 0.5") \
        .dropDuplicates(["doc_id"]).select("doc_id", "lang_pred")
    return docs.join(found, "doc_id").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, once if its id is repeated."""
    found = near_duplicates.near_duplicates(docs).select("doc_id", "kept").checkpoint()
    doubtful = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("kept").alias("kept")).where("n > 1 or not kept").select("doc_id")
    kept = found.where("kept").select("doc_id")
    return sieved(docs, doubtful, "left_anti").unionByName(
        sieved(docs, doubtful).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = decontamination.contaminated_documents(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").checkpoint()
    return sieved(docs, leaks, "left_anti").unionByName(sieved(docs, leaks).join(leaks, "doc_id", "left_anti").select(docs.columns))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values; ``n_chars`` follows the new text."""
    return pseudonyms.pseudonymized(docs, queries.pseudonym_key()).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 4,096 tokens."""
    return queries.packed(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pseudonyms", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to packed sequences."""
    docs = queries.documents(spark, sf_dir)
    workspace = new_workspace(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{workspace}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
