"""Builders for column expressions as Spark SQL strings.

Every function takes SQL expressions (usually column names) and returns one, ready for
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. A string reaches the JVM in one call,
whereas a ``Column`` tree takes several calls per node, which adds seconds to a wide report.
"""
