"""Spark SQL expression builders.

Each helper takes column names or SQL expressions as strings and returns a SQL string for
``selectExpr``, ``where`` or ``expr``. The expressions run entirely in the JVM and are independent
of the session time zone and ANSI mode.
"""
