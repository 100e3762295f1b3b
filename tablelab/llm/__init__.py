"""Training-data operators over a table of documents.

Each module holds one operator as a function from DataFrames to a DataFrame.
``queries`` applies them to the ``documents`` table of a data folder.
"""
