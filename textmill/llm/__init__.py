"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns
one output row per input row. All operators handle edge cases the same way:

* Null text is treated as an empty string, and text is never truncated.
* Duplicate rows are preserved and get identical results. Rows with the same id but different text,
  and rows with a null id, each get the result for their own text.
* Other columns pass through, but are overwritten if they share a name with an output column.
* Empty input produces an empty result with the usual schema.
"""
