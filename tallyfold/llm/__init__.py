"""Operators that prepare text collections for language-model training.

Each module holds one operator with a general interface and one function of
(spark, folder) that applies it to the folder's tables with production
parameters.  Nothing else in the library depends on this subpackage.
"""
