"""Prepare training data for language models: text extraction, filtering, deduplication and tokenization.

The operators take DataFrames. Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and
``html``. Functions that compute per-row results read only those columns and return one row per input row. Functions
named ``drop_*`` filter rows and preserve all input columns, regardless of their names.
"""
