"""Corpus jobs: each takes ``(spark, root)``, a folder of Parquet tables, and returns a DataFrame.

Tokenizer files are read from ``folder``, or from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.bpe import encode_texts
from rigsight.llm.collocations import collocations
from rigsight.llm.html_text import extract_text
from rigsight.llm.leaks import find_leaks
from rigsight.llm.licences import scan_licences
from rigsight.llm.quality import fit_quality, quality_rules
from rigsight.llm.repeats import remove_repeats
from rigsight.llm.secrets import find_secrets, span_list
from rigsight.llm.simhash import near_duplicates
from rigsight.llm.token_counts import count_tokens
from rigsight.llm.top_scores import top_scores
from rigsight.llm.warc import page_records, read_archives, write_archives
from rigsight.session import checkpoint_dir, delete_at_exit
from rigsight.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without passages of 35 words and more that occur elsewhere."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Which licences every document names or quotes, and how much of a known notice it holds."""
    found = scan_licences(read_table(spark, root, "documents"))
    base = F.array_distinct("places.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"),
        F.array_max("places.first_word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("spans.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"),
        "spans",
    )


def document_token_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How many tokens every document costs, and which are too long for the model's context."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file(PIECE_MODEL, folder))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items occur in which documents, so that neither is trained on."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(read_table(spark, root, "documents"))


def encoded_document_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare encoders."""
    encoded = encode_texts(read_table(spark, root, "documents"), tokenizer_file(BYTE_VOCABULARY, folder), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    docs = read_table(spark, root, "documents")
    return quality_rules(docs, fit_quality(docs, read_table(spark, root, "labels")))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(span_list("secrets", "assign", "access", "hex"), 256).alias("base_sha256"),
        span_list("secrets", "assign", "access", "hex", "literal").alias("spans"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store all web pages as WARC files in the shared folder and list the records read back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    delete_at_exit(spark, path)
    write_archives(read_table(spark, root, "pages"), path)
    return page_records(read_archives(spark, path))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The most typical phrases of every language in the documents."""
    return collocations(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector, to measure approximate indexes against."""
    return top_scores(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
