"""Operators that preprocess a text corpus for language model training.

Every operator processes texts without truncation and returns no rows for empty input. Its docstring
describes how it handles nulls, empty strings, ties, duplicate rows and column name collisions.

No other farehouse module imports this package. Install its dependencies with the `llm` extra.
"""
