"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with its own interface over DataFrames.
``queries`` applies them to a folder of Parquet tables.  Nothing outside this
package imports it.
"""
