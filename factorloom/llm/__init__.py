"""Text corpus preparation for language model training: filtering, deduplication and encoding.

The operators share these conventions:

- They take a DataFrame and the names of the input columns, and ignore all other columns. When
  input columns are passed through, an output column replaces any input column of the same name.
- Each row is a document. Ids may be duplicated or null, and each duplicate row gets its own
  result, unless documented otherwise.
- Null text is treated as empty, and empty input produces an empty result with the usual schema.
"""
