"""Operators that turn raw text documents into language-model training data.

Nothing else in the library imports this package. Every operator takes DataFrames
and returns DataFrames; ``staylake.llm.queries`` applies each one to a folder's
whole ``documents`` table with production parameters.
"""
