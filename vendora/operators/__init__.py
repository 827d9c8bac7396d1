"""General DataFrame operators.  They take column names as parameters and know nothing
about products or sales."""
