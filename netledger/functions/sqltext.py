"""Helpers for expressions written as Spark SQL text.

Large expression trees (rule-tree checks, per-document model sections with
higher-order functions) are written as SQL text and parsed once on the JVM,
instead of being assembled node by node through Python calls.
"""

from __future__ import annotations

from netledger.functions.text import WHITESPACE

# White space removed by ``strip``, as a SQL literal of unicode escapes.
WHITESPACE_SQL = "'" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "'"


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(x: str) -> str:
    """``x`` without leading and trailing Unicode white space (null stays null)."""
    return f"btrim({x}, {WHITESPACE_SQL})"
