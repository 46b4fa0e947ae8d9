"""Column expressions shared by the operators.

Unless its signature says otherwise, each function takes Spark SQL expression strings, usually plain
column names, and returns a ``Column`` that uses only built-in functions (no UDFs).
"""
