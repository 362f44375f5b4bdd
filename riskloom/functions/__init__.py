"""Column expressions. They use only built-in Spark SQL functions, so rows never leave the JVM.

Helpers that are applied to hundreds of columns at once return SQL strings and end in ``_sql``:
one ``selectExpr`` is far cheaper to build than thousands of ``Column`` calls into the JVM.
"""
