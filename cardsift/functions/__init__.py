"""Spark SQL expression builders.

The builders take and return SQL strings, so feature definitions can be plain constants. A SQL string also needs only
one JVM call per column, whereas a tree of ``Column`` objects needs dozens, which adds up to seconds on wide tables.
"""
