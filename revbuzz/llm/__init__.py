"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors;
`queries` applies the operators to the stored tables. Nothing outside this
subpackage imports it.
"""
