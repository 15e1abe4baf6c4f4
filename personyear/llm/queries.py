"""Corpus jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.llm import (embeddings, fingerprints, languages, lexical, mixing, ngram_join, packing, personal, resampling, secrets,
                            sentences, tokens)
from personyear.llm.scratch import Scratch
from personyear.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, positions and their digest."""
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of 1.5 times the corpus, its sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.cycled_weights(docs))


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read every document back."""
    path = f"{Scratch(spark, 'tokens').root}/store"
    tokens.write_token_store(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return tokens.read_documents(spark, path)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they follow an edit of a third."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label at cosine 0.98."""
    return embeddings.dedup_embeddings(read_table(spark, tables_dir, "embeddings"))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0,
                                  capacity=packing.Capacity(documents=2048))  # as many as there are tokens


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by word 5-gram similarity of 0.8 or more."""
    return ngram_join.join_similar(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return sentences.remove_repeated_spans(read_table(spark, tables_dir, "documents"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = languages.in_fold(F.col("doc_id"))
    model = languages.fit_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all documents, and rank the 20 best for every benchmark item."""
    path = f"{Scratch(spark, 'lexical').root}/index"
    lexical.write_index(read_table(spark, tables_dir, "documents"), path)
    return lexical.search(spark, path, read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return personal.find_personal_data(docs, personal.fit_labels(docs))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
