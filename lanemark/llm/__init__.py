"""Prepare text corpora for language-model training: filtering, deduplication, scoring and tokenization.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Per-document operators add their results as
columns, overwriting columns of the same name. Cross-document operators return a separate DataFrame and ignore extra
input columns. Empty input always produces an empty result with the usual schema.
"""
