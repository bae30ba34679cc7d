"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames,
and a thin job taking ``(spark, folder)`` that applies it to whole tables.
"""
