"""Spark SQL expression builders.

Each function takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``F.expr``.
A wide schema needs thousands of expression nodes, and a SQL string reaches the JVM in one Py4J
call, whereas ``Column`` objects need several calls per node. The expressions use only built-in
functions, so rows stay in the JVM, and results are independent of the session time zone.
"""
