"""Column expressions: pure functions from Columns to a Column.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; there is no Python UDF on any hot path.
"""
