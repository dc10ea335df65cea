"""Operators for preparing language-model training data with Spark.

Every module holds one operator (a function from DataFrames to a DataFrame) and
the job that applies it to the ``documents`` or ``embeddings`` table of a folder.
"""
