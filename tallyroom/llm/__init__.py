"""Web text preprocessing for language model training: filtering, deduplication, scanning and tokenization.

Operators that annotate documents follow these conventions:

- They take a DataFrame with ``text``, plus ``doc_id`` when documents are compared, and return one row per input
  row. Duplicate rows are preserved, a null ``doc_id`` is treated as a regular id, and empty input gives empty output.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Other columns pass through unchanged, except that an output column replaces an input column of the same name.
"""
