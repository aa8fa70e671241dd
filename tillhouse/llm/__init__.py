"""Text corpus preprocessing for LLM training: cleaning, deduplication, scoring and tokenization.

Every operator takes a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- a null `doc_id` is treated like any other ID, and duplicate rows produce duplicate results;
- empty input produces empty output with the usual schema;
- other columns are never read, regardless of their names. Operators that filter or transform
  documents pass them through, and operators that report on documents drop them.
"""
