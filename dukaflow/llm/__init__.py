"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its general interface and, at its end, the
function ``(spark, tables_dir)`` that applies it to the ``documents`` (or
``embeddings``) table of a folder.
"""
