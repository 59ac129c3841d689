"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ...) or conversations, plus the thin job that runs it over
``<source_dir>/documents.parquet``. Words are the same everywhere: maximal runs of
characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""
