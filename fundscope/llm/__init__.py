"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames, with its own documented
treatment of NULLs, empty and very long texts.  :mod:`fundscope.llm.queries`
applies them to a folder of tables.
"""
