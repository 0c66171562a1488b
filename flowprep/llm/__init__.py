"""Turn a corpus of documents into training data for language models.

The rest of the library doesn't depend on this package. ``queries`` applies each operator to a directory of tables.

All operators treat null text as empty and invalid UTF-8 as U+FFFD, and never truncate their input text. Operators
that add columns overwrite existing columns with the same names and preserve the rest.
"""
