"""Column expression helpers.

Most helpers take column names (or SQL expressions) as strings and build a single SQL expression.
Census jobs apply them to hundreds of columns at once, where chaining `Column` operations would
add seconds of Py4J round trips.
"""
