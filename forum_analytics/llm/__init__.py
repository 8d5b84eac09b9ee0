"""Operators that turn a raw text collection into training data for language models.

Each module holds one operator with its query ``name(spark, base_dir)``.  The
tables are ``documents`` (doc_id, text, ...), ``labels`` and ``benchmark``.
"""
