"""Scalar functions implemented as Spark SQL expression builders.

Each takes column names or SQL expressions and returns a SQL string that uses only built-in functions. The results
can be used in ``selectExpr``, ``where``, ``expr`` and higher-order function lambdas, and are evaluated in the JVM.
"""
