"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written
as Parquet and read again.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import langid, linedup, mixing, neardup, packing
from fleetlens.llm.tables import read_corpus_table, tokenizer_file
from fleetlens.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
#: Columns that stages read or write.
OWN = ("doc_id", "text", "lang", "source")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the stages' own in one, so that no operator replaces them."""
    others = [c for c in docs.columns if c not in OWN]
    return docs.select(*(c for c in docs.columns if c in OWN), F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def put_back(docs: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The columns that were set aside, with ``new`` values for some."""
    return docs.select(*((new[c] if c in new else F.col(c) if c in OWN else F.col("_others")[c]).alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, which replaces the one they were labelled with."""
    found = langid.predict(set_aside(docs), langid.train(docs.select("doc_id", "text", "lang"))).where(~F.col("rejected"))
    return put_back(found, docs.columns, lang=F.col("lang_pred"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that held nothing else go."""
    cut = linedup.without_repeated_lines(set_aside(docs)).where((F.col("removed_lines") == 0) | F.col("text").rlike("\\S"))
    return put_back(cut, docs.columns, n_chars=F.length("text").cast("bigint"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.  Without an id, only equal texts are a group."""
    first = neardup.near_duplicates(docs).where("is_first").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id IS NULL"))
    return kept.dropDuplicates(["doc_id", "text"])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn, some more than once, so that no source or language outweighs the others too far."""
    return put_back(mixing.mixed(set_aside(docs)).where("selected"), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and its offset there."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids"])


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result kept in the shared checkpoint folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
