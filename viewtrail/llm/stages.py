"""Corpus cleaning stages: ``(spark, docs, folder) -> DataFrame``.

``docs`` has the columns of the documents table; further columns are dropped.
Every stage but the last returns those columns for the documents it keeps.
``folder`` holds the other tables a stage needs.

Rows are told apart by doc_id and text together: different texts that share a
doc_id, or have none, are documents of their own. A null doc_id comes before
all others.

Stages that run Python lower the session's number of rows in an Arrow batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm import byte_bpe, decontamination, language_id, line_dedup, near_duplicates
from viewtrail.llm.key_filter import split_by_match
from viewtrail.llm.tables import DOCUMENT_COLUMNS, cut, read_table, send_few_rows


#: Least share of a text's words in its language. Of 1990 held-out documents in
#: learned languages 2 fall below, both of at most 80 characters. With English
#: left out of training 540 of its 1182 do; German, Spanish and French, left out
#: in turn, resemble a learned language too much (3 of 808 below).
LEAST_SCORE = 0.5


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without words, and
    those of which no language has ``LEAST_SCORE`` of the words. A missing
    ``lang`` becomes the predicted one."""
    send_few_rows(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language_id.train(docs)
    if not model.labels:  # nothing to learn from, so nothing to judge by
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (language_id.identify(docs, model)
            .where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*DOCUMENT_COLUMNS))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand elsewhere before. Documents of which nothing
    remains are dropped; n_chars follows the text."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    changed = F.col("n_removed") > 0
    return (line_dedup.remove_repeated_lines(docs, keep=["lang", "source", "n_chars"])
            .where(F.col("text").rlike(line_dedup.NOT_BLANK))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*DOCUMENT_COLUMNS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id of each near-duplicate group."""
    send_few_rows(spark)
    docs = docs.select(*DOCUMENT_COLUMNS).withColumn("row", F.xxhash64("doc_id", "text"))
    named = docs.select(F.struct("doc_id", "row").alias("doc_id"), "text")
    copied = cut(near_duplicates.near_duplicate_groups(named).groupBy("doc_id.row")
                 .agg(F.count("*").alias("copies"), F.bool_or(F.expr("doc_id = group_id")).alias("kept"))
                 .where("copies > 1 or not kept"))
    single, others = split_by_match(docs, copied, "row")
    others = others.join(copied.where("not kept"), "row", "left_anti").dropDuplicates(["row"])
    return single.unionByName(others).select(*DOCUMENT_COLUMNS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    send_few_rows(spark)
    docs = docs.select(*DOCUMENT_COLUMNS).withColumn("row", F.xxhash64("doc_id", "text"))
    leaks = cut(decontamination.find_leaks(docs.select(F.col("row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
                .select(F.col("doc_id").alias("row")).distinct())
    clean, others = split_by_match(docs, leaks, "row")
    return clean.unionByName(others.join(leaks, "row", "left_anti")).select(*DOCUMENT_COLUMNS)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (binary, four bytes each) and their
    number, for training."""
    send_few_rows(spark)
    return (byte_bpe.encode_texts(docs.select(*DOCUMENT_COLUMNS))
            .select("doc_id", "lang", "source", "token_ids",
                    (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")))
