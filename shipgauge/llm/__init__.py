"""Prepare text corpora for language-model training: filtering, deduplication and tokenization.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They select
only the columns they need, so extra columns never cause name collisions. Null text is treated as
empty, and invalid UTF-8 bytes are replaced with U+FFFD. ``queries`` applies each operator to the
tables in a folder. Nothing else in the library depends on this package.
"""
