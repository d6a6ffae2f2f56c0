"""Preparing text corpora for language-model training.

Each module holds one operation as DataFrame code, with a function
``(spark, data_dir) -> DataFrame`` that applies it to its whole table.
Nothing else in the library imports this package.
"""
