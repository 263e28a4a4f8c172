"""The text operators applied to whole tables of a folder of Parquet files.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``conversations`` (conv_id, turn, role, text).  Vocabulary files of the
tokenizers lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import align_tokens, chat, decontaminate, fill_middle, hidden_markov, jaccard, main_text, mixing, token_files, toxicity, url_filter, warc, winnow
from cinestat.llm.common import saved, word_count
from cinestat.llm.tokens import read_vocabulary
from cinestat.session import new_run_dir

#: Host, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Fixed fold of a row, 0 to ``folds`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(saved(docs, "document-sizes"), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def learn_document_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Toxicity model of ``docs`` and the labels outside fold 0 of 5."""
    return toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(fold("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; rows of fold 0 lend no labels to the model."""
    docs = _table(spark, folder, "documents")
    score = toxicity.toxicity_score(learn_document_toxicity(spark, docs, folder))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return jaccard.similar_components(_table(spark, folder, "documents"), size=4, percent=85)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Hidden Markov and unigram log probabilities of every document; fold 0 of 10 is held out."""
    docs = _table(spark, folder, "documents")
    scored = hidden_markov.score_texts(docs, F.coalesce(fold("doc_id", 10) != 0, F.lit(True)))
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's perspective, one row per turn."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages")
    text = main_text.main_text(main_text.fit_main_text(pages))
    return pages.select("page_id", "url", text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives, normalised, and read back record by record."""
    run = new_run_dir(spark, "archives")
    warc.write_monolithic(warc.warc_records(_table(spark, folder, "pages")), f"{run}/monolithic")
    warc.normalise(spark, f"{run}/monolithic", f"{run}/records")
    return warc.read_archives(spark, f"{run}/records")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowing fingerprints of every document and of its edited text."""
    return winnow.compare_with_edit(_table(spark, folder, "documents"))


def _vocabulary(name: str) -> bytes:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document written to binary files, and each document's ids as read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the output and of the restored text."""
    return fill_middle.digests(fill_middle.fill_in_middle(_table(spark, folder, "documents")))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document."""
    return align_tokens.compare_tokenizers(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
