"""From raw documents to training tokens.

Each stage works on all documents that the one before it kept:

1. quality rules drop junk,
2. of near duplicates, one document stays,
3. documents that hold benchmark items go,
4. secrets are masked,
5. texts become token ids.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.bpe import encode_texts
from rigsight.llm.jobs import BYTE_VOCABULARY, tokenizer_file
from rigsight.llm.leaks import drop_leaks
from rigsight.llm.quality import fit_quality, is_good
from rigsight.llm.secrets import mask_secrets
from rigsight.llm.simhash import drop_near_duplicates
from rigsight.operators.series import materialize
from rigsight.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts go."""
    return docs.where(is_good(F.col("text"), fit_quality(docs, read_table(spark, root, "labels"))))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, at most 2 differing bits."""
    return drop_near_duplicates(docs, shingle=3, most_bits=2)


def keep_unseen(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date."""
    hidden = docs.withColumn("text", mask_secrets(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    encoded = encode_texts(docs, tokenizer_file(BYTE_VOCABULARY), decoded=True)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", F.col("decoded_text").alias("text"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("secret masking", hide_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
