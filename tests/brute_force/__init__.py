"""Reference implementations that compute expected query results row by row in plain Python, without library code.

Every function takes the input `Tables` and returns tuples in the column order of the corresponding query.
"""
