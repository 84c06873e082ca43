"""Row-level expression builders that use only Spark's built-in functions.

Each takes and returns Spark SQL strings, so it works with ``selectExpr``, ``where``, ``functions.expr``
and ``spark.sql``, and a wide projection needs one JVM call instead of hundreds.
"""
