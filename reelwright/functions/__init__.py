"""Row-level helpers. Most take and return Spark SQL expression strings, so they can be nested in any expression."""
