"""Operators that prepare text for language-model training: language, quality, duplicates,
benchmark leaks, tokens, archives."""
