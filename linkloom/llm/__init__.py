"""Text corpus preparation for language model training.

The operators take and return DataFrames or columns; ``queries`` applies them to stored tables.
Nothing else in the library depends on this subpackage.
"""
