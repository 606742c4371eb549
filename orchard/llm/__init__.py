"""Text operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a folder. Nothing else in the library imports this package.
"""
