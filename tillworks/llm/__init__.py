"""LLM training data preparation: language identification, deduplication, mixing, tokenization and search.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is always treated as empty.
"""
