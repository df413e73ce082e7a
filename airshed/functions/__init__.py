"""Scalar and aggregate expressions, built as Spark SQL strings.

Each function takes SQL expressions and returns one, for use in ``selectExpr``, ``where`` or
``F.expr``. A SQL string needs one JVM call, whereas a ``Column`` tree needs several per node;
for the wide feature tables in this package, those calls dominate planning time.
"""
