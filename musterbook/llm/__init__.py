"""Text corpus preparation for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and handles edge
cases consistently:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the row whose text sorts last.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing outside this package imports it.
"""
