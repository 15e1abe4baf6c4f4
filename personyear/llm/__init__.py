"""Preparing text corpora for language-model training, on Spark.

Each module is one operator over a ``documents`` table (or ``embeddings``,
``pages``); :mod:`personyear.llm.queries` applies them to a folder of tables.
"""
