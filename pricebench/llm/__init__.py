"""Operators that prepare text for language-model training.

Each module holds one operator with its own docstring on method, parameters
and edge cases. :mod:`pricebench.llm.queries` applies them to stored tables.
"""
