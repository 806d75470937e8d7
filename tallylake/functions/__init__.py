"""Row-level expressions, built as Spark SQL strings.

SQL fragments compose as plain text and are sent to the JVM in a single call. Records have about forty typed fields,
and building their casts from ``Column`` objects would take longer than running a small batch.
"""
