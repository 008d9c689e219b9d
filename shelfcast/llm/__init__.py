"""Text corpus preparation for language model training: extract, filter, deduplicate, count, pack and shard.

Document operators read the columns ``doc_id`` (an integer) and ``text``; web page operators read ``page_id``,
``url`` and ``html``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Every input row is processed, including duplicates and rows with a null id. Empty input produces empty output.
- Reporting functions return the id and their own output columns, and ignore all others. Functions that filter or
  rewrite return exactly the input columns, regardless of their names.

Nothing else in the library imports this subpackage.
"""
