"""Operators that turn raw documents and web pages into training data for language models.

See README.md in this directory for each operator. Nothing else in the library imports this package.
"""
