"""Scalar and aggregate expression builders.

Every builder takes and returns Spark SQL strings for use in `selectExpr`, `where`, `expr` or `spark.sql`. A rule with
dozens of keywords therefore needs one JVM call rather than hundreds of `Column` calls.
"""
