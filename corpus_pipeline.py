"""Turn a folder of raw documents into packed training sequences.

Stages run in order.  Each takes what the one before kept, is written as
Parquet, and is read back for the next.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.llm import languages, mixing, ngram_join, packing, secrets
from personyear.llm.queries import tokenizer_file
from personyear.llm.scratch import Scratch
from personyear.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those that fit two of the corpus's
    languages alike.  Longer texts in other languages mostly stay."""
    return languages.keep_identified(docs, languages.fit_languages(docs))


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells rows apart by id and content."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64(*docs.columns).alias("content")))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each near-equal group.

    Repeated rows are one document; rows that share only their id, or have
    none, are judged apart.
    """
    rows = _rows(docs)
    gone = ngram_join.join_similar(rows, id_col="_row").where("component_id <> _row").select("_row").distinct()
    return rows.dropDuplicates(["_row"]).join(gone, "_row", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and draw documents until each source has its share of words.

    Repeated rows are drawn one by one.  Texts without words are never drawn.
    """
    rows = _rows(docs)
    taken = mixing.mix_sources(rows, mixing.cycled_weights(docs), id_col="_row").where("taken > 0")
    times = taken.groupBy("_row").agg(F.sum(F.expr("taken div size")).alias("_times"))
    copies = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return rows.dropDuplicates(["_row"]).join(times, "_row").select(*docs.columns, copies).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0,
                                  capacity=packing.Capacity(documents=2048))  # as many as there are tokens


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("secrets", without_secrets),
          ("mix", mixed), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
