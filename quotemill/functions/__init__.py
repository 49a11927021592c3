"""Scalar and window expressions as Spark SQL strings for ``selectExpr``, ``where`` and ``expr``.

SQL strings produce the same plans as ``Column`` objects but need only one JVM call per expression.
"""
