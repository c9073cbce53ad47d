"""Prepare text corpora for language model training: scoring, deduplication, mixing and packing.

The operators take and return DataFrames. Unless documented otherwise, they handle edge cases
as follows:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id cannot be referenced and are dropped. Rows with the same id are
  deduplicated, keeping the row whose text sorts last.
- An operator only reads the columns it specifies, so other columns may have any name.
- Empty input produces an empty result with the usual schema.
"""

from catalogspark.session import register_pickle_by_value

register_pickle_by_value(__name__)
