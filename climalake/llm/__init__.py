"""Corpus preparation for language-model training: one module per operator.

The operators take DataFrames with a document id and a text column and return
DataFrames; ``queries`` applies them to the stored tables with production
parameters.  Nothing outside this subpackage imports it.
"""
