"""Corpus preparation for language-model training: filters, deduplication, scans and mixing.

Every operator takes and returns DataFrames. Document tables have an integer
``doc_id`` and a string ``text``; other columns are passed over or kept as the
operator says. Nothing in the rest of the library depends on this package.
"""
