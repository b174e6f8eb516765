"""Text corpus preparation for language-model training: cleaning, scoring, mixing and packing.

The operators take DataFrames with `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as empty, and text is never truncated.
- A null `doc_id` is a valid id. Rows with the same id but different text are distinct
  documents. A repeated row gets its own result and counts as a duplicate.
- Other columns are never read, so their names cannot collide. Functions that return input
  rows return them unchanged.
- Empty input produces an empty result with the usual schema.
"""
