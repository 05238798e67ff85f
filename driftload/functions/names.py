"""Identifier helpers shared by every statement the loader issues."""

from __future__ import annotations


def quote(name: str) -> str:
    """Quote one identifier for Spark SQL, escaping embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def qualified(*parts: str) -> str:
    """Quote and join a multi-part name such as ``lake.pbp``."""
    return ".".join(quote(p) for p in parts)


def fold(name: str) -> str:
    """Case-folded form used to compare names the way Spark resolves them."""
    return name.lower()
