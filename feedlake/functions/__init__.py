"""Column-level expression helpers.

Most take and return Spark SQL strings, so they can be nested in SQL lambdas or passed directly to
``selectExpr``, ``where`` or ``F.expr``. None depends on the session's time zone or ANSI mode.
"""
