"""Tests for the corpus operators. Tokenizer files are read from ``TOKENIZER_DIR``."""
