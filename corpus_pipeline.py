"""Turn raw documents into packed training sequences.

``run`` takes the documents of a folder through quality rules, exact and near
deduplication and source mixing, and packs what is left.  Each stage's result is
written as Parquet and read again by the next one.  Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import documents, stored
from crashlens.llm.exact import exact_duplicates
from crashlens.llm.mixing import mix, word_count
from crashlens.llm.packing import pack_documents
from crashlens.llm.quality import quality_rules
from crashlens.llm.queries import word_tokenizer
from crashlens.llm.simhash import near_duplicates


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return _kept(docs, quality_rules, "kept")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with the same text but for white space."""
    return _kept(docs, exact_duplicates, "kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _kept(docs, near_duplicates, "first_of_component")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents so that each source has its share of words."""
    sized = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("source"), word_count("text").alias("size"))
    mixed = mix(sized, "size").where("copies > 0")
    return mixed.select("doc.row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of tokens."""
    return pack_documents(docs, word_tokenizer())


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: str) -> DataFrame:
    """The documents with a good verdict; other names keep their columns from those that the judge adds."""
    own = [c if c in ("doc_id", "text") else f"own_{place}" for place, c in enumerate(docs.columns)]
    return judge(docs.toDF(*own)).where(verdict).select(own).toDF(*docs.columns)


STAGES = [
    ("quality rules", drop_poor),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
