"""Turn a table of documents into a mixed training corpus.

Four stages, each over all that the one before it kept: toxic documents go,
one document of each group of near copies stays, documents with benchmark
passages go, and the rest is mixed to source weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import decontaminate, jaccard, mixing, queries, toxicity
from cinestat.llm.common import saved, word_count


#: Number of a document's row, unique in a written table; ids can be missing or repeated.
ROW = "corpus_row_id"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers that stay the same however often the rows are read."""
    return docs if ROW in docs.columns else saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half, with row numbers that hold once the result is written."""
    score = toxicity.toxicity_score(queries.learn_document_toxicity(spark, docs, folder))
    return docs.where(score(F.col("text")) < 0.5).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Near copies share 80 % of their five-word shingles.  Different texts stay
    even if they have the same id or none; of texts without words one stays
    for every id.
    """
    docs = numbered(docs)
    groups = jaccard.similar_components(docs, size=5, percent=80, doc_id=ROW).withColumnRenamed("doc_id", ROW)
    wordless = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    group = [F.when(~wordless, F.col("component_id")).alias("component"), F.when(wordless, F.col("doc_id")).alias("id")]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    chosen = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy(*group).agg(first.alias(ROW)).select(ROW)
    return docs.join(chosen, ROW, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    docs = numbered(docs)
    leaks = decontaminate.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), doc_id=ROW)
    return docs.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the words that the mix takes of each (size, source_size, target, taken)."""
    return mixing.mix_sources(docs.drop(ROW), word_count(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
