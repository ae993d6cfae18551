"""Operators that turn a text corpus into training data for language models.

This package is independent of the card jobs: nothing else in the library imports it. An operator may evaluate its
input more than once, so the input must be deterministic, such as a stored table.
"""
