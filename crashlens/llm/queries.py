"""The corpus operators applied to a folder's ``documents`` table.

Each function takes (spark, folder) and returns one row for each document, or
for each piece of one where documents are packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.alignment import align_tokens, count_links
from crashlens.llm.classifier import score_quality, train_classifier
from crashlens.llm.common import documents, stored
from crashlens.llm.exact import exact_duplicates
from crashlens.llm.language import held_out, identify_language, learn_languages, read_pieces
from crashlens.llm.licences import scan_licences
from crashlens.llm.mixing import mix, word_count
from crashlens.llm.packing import pack_documents
from crashlens.llm.passages import remove_repeated_passages
from crashlens.llm.phrases import collocations
from crashlens.llm.private import personal_data, train_tagger
from crashlens.llm.quality import quality_rules
from crashlens.llm.simhash import near_duplicates
from crashlens.llm.wrappers import extract_articles


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    found = near_duplicates(documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", "fingerprint", "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document."""
    sized = documents(spark, folder).select("doc_id", "source", word_count("text").alias("size"))
    return mix(sized, "size").select(
        "doc.doc_id", "doc.size", "source_size", "target", (F.col("copies") * F.col("doc.size")).alias("taken")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality_rules(documents(spark, folder, "doc_id", "text")).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into training sequences."""
    return pack_documents(documents(spark, folder), word_tokenizer())


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with the same text but for white space."""
    found = exact_duplicates(documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of smaller documents are cut."""
    left = remove_repeated_passages(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of plain matches, and all spans."""
    docs = documents(spark, folder, "doc_id", "text")
    found = personal_data(docs, train_tagger(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def licences_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, and the sentences that show them."""
    return scan_licences(documents(spark, folder, "doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from those that are not held out."""
    docs = documents(spark, folder, "doc_id", "text", "lang")
    model = learn_languages(docs, read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from labelled ones that are not held out."""
    docs = documents(spark, folder, "doc_id", "text")
    scored = score_quality(docs, train_classifier(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how a byte tokenizer's and a piece tokenizer's tokens overlap, and how common those links are."""
    files = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(documents(spark, folder, "doc_id", "text"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = stored(aligned.select("doc.doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "aligned")
    return count_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_articles(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text", "n_chars")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most beyond chance."""
    return collocations(documents(spark, folder, "lang", "text"))
