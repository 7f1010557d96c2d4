"""Corpus preparation for language-model training: extract, filter, deduplicate and pack.

Text operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise,
they handle edge cases as follows:

- Null text is treated as an empty string. Text is never truncated.
- Every row is a document, even if its ``doc_id`` is null or duplicated.
- Extra columns, regardless of name, are ignored by reports and passed through by filters.
- Empty input produces an empty result with the usual schema.
"""
