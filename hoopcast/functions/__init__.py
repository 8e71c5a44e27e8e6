"""Row-level Spark SQL expression strings for ``selectExpr``, ``where`` and ``F.expr``."""
