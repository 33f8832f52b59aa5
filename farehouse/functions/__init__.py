"""Column expressions that use only Spark built-in functions.

Arguments are column names. Functions ending in ``_sql`` return a Spark SQL string instead of a
``Column``, so the result can be nested in another expression or used in a view definition.
"""
