"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames, and a job ``<name>_job(spark,
data_dir)`` that applies it to the ``documents`` table of a folder with production settings.

Nothing outside this package imports it.
"""
