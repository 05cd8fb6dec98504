"""Text corpus preprocessing for language-model training.

Operators take and return DataFrames. Those that evaluate individual documents append their output
columns to the input, replacing any existing columns with the same names.
Nothing else in the library imports this package.
"""
