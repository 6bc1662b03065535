"""Column expressions: every function takes and returns `pyspark.sql.Column`.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and work the same on a wide table column or a cell of the long form.
"""
