"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and export.

A documents table has ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

- Each input row is a document and produces an output row, even if its id is null or the row is a duplicate.
- Null text is treated as an empty string, and text is never truncated.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
