"""SQL expression builders for scalar transformations, using Spark's built-in functions.

Each function takes SQL expression strings and returns one, so the same definition works in
DataFrame operators, higher-order array functions, and the SQL functions in `registry`.
"""
