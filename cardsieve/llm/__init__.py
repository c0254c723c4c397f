"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (`doc_id`, `text`) or pages (`page_id`, `url`, `html`).
Unless documented otherwise:

- null text is treated as an empty string, and input text is never truncated;
- each input row is a separate document, even if its id is null or duplicated;
- empty input produces an empty result with the usual schema;
- extra columns do not affect an operator. Filters pass them through unchanged, and operators that
  add columns overwrite existing columns of the same name.
"""
