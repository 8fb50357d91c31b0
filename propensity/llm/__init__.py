"""Operators for building language-model training corpora on Spark.

Each module holds one operator with a general interface over DataFrames;
:mod:`propensity.llm.queries` applies them to the corpus tables of a folder.
Nothing outside this package imports it.
"""
