"""Spark SQL expression builders.

Each function takes and returns SQL strings for use in ``selectExpr``, ``where`` and ``expr``. This sends a long
expression to the JVM in a single call instead of one call per ``Column`` operator. Column names that come from
data, such as a request, are never interpolated: they are aliased through the ``Column`` API first.
"""
