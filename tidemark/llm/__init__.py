"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame, and
a job ``(spark, folder) -> DataFrame`` that applies it to a stored table.
"""
