"""Operators for preparing text corpora as language-model training data.

Each module holds one operator over DataFrames of documents or web pages;
:mod:`murmur.llm.queries` applies them to the tables of a data folder.
"""
