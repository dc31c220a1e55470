"""Text preprocessing for language-model training: cleaning, deduplication, mixing and encoding.

Most operators take *documents*: any DataFrame with an integer `doc_id` and a string `text`.
Operators that add columns overwrite input columns of the same name. Filters return all input
columns unchanged. Nothing else in the library depends on this package.
"""
