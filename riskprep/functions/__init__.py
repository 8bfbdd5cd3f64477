"""Builders for scalar and aggregate Spark SQL expressions.

Each function takes and returns SQL expression strings, ready for ``selectExpr``, ``where`` or
``F.expr``. Strings keep wide projections cheap to build, and let fitted preprocessing be saved as the
same expressions that apply it. All expressions are evaluated in the JVM.
"""
