"""Operators that turn crawled pages and documents into training data for language models.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- Duplicate rows get identical results, and empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, including nulls. An output column overwrites an input column of the same name.
"""
