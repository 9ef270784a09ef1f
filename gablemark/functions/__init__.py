"""Row-level column expressions that run natively in the JVM.

Functions ending in ``_sql`` return SQL strings that can be composed into larger expressions.
"""
