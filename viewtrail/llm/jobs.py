"""The operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    page_text,
    personal_data,
    substring_dedup,
    token_counts,
    vector_search,
    web_archive,
)
from viewtrail.llm.tables import read_table
from viewtrail.session import shared_dir


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document. A third of the documents, chosen
    by a checksum of the id, is held out from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes."""
    return byte_bpe.round_trip_digests(read_table(spark, folder, "documents"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a
    context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), limit=512)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of 13 words that a
    document with a smaller id has too, and a digest of the other words."""
    return (substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest
    doc_id, and whether the document is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("keep"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand elsewhere before, equal or
    within two edits."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of the highest inner product with every twentieth one."""
    vectors = vector_search.integer_vectors(read_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read each back through the capture index."""
    pages = read_table(spark, folder, "pages")
    target = f"{shared_dir(spark)}/web-archive-{uuid.uuid4().hex}"
    shards = web_archive.archive_pages(pages, target)
    return (web_archive.read_captures(pages, target, shards)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how many spans the fixed patterns
    find of each kind, a digest of them, and all spans with the model's."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    order = F.array(*(F.lit(k) for k in personal_data.KINDS))
    every = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("n"), s["kind"].alias("kind"),
        s["end"].alias("end"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written_spans(F.col("base")), 256).alias("base_sha256"),
                        written_spans(every).alias("spans"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    return (page_text.main_text(read_table(spark, folder, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
