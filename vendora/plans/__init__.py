"""The product, sales, regional and store-order jobs, built from the general operators.

Every job is a function of input DataFrames returning a DataFrame (or, for sinks, writing
tables and returning what it reads back).  ``jobs`` binds them to a feed folder.
"""
