"""Column expressions. All use built-in Spark functions and run inside the JVM.

Helpers that are applied to dozens of columns take a column name and build a SQL string, which needs
a single Py4J call where a chain of ``Column`` operators would need hundreds.
"""
