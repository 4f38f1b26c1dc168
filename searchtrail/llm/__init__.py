"""Operators that turn a raw text corpus into training data for language models.

Each module implements one method, and `queries` applies them to a folder of tables. Nothing else in the library
imports this package, so it can be left out of a deployment. See README.md in this folder for usage.
"""
