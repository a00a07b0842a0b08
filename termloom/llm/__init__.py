"""Corpus preprocessing for language model training: extraction, filtering, deduplication, tokenization and export.

Operators take a table with `doc_id` and `text`, or with `page_id`, `url` and `html`. Unless documented otherwise:

- Null text is treated as an empty string, and null IDs are passed through like any other ID.
- Each input row produces one output row, even with duplicate rows or IDs. Empty input produces empty output.
- Extra input columns are ignored regardless of their names. Filters pass them through unchanged.
- Text is never truncated.
"""
