"""Operators for preparing text corpora: documents, web pages, token ids and embeddings.

Each module holds one operator with its general interface and a ``*_job``
function of ``(spark, input_dir)`` that applies it to a whole input table.
"""
