"""Scalar Spark SQL expression builders.

Each function takes column names or Spark SQL expressions and returns a Spark SQL expression, for use
in ``selectExpr``, ``where`` or ``F.expr``. SQL strings need one JVM round trip per expression, whereas
``Column`` objects need one per operator, which matters for plans rebuilt in every micro-batch.
"""
