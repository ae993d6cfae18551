"""Transformations from DataFrames to DataFrames. They know nothing of input or output paths.

Some run a job when they are called: to measure groups and keys before choosing a route, or to
checkpoint a result that their plan reads several times.
"""
