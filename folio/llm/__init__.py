"""Preparation of text for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and whatever else the caller keeps there) and a ``run_*(spark, tables_dir)``
wrapper that applies it to the whole stored table.
"""
