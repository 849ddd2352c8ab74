"""Helpers for rendering Spark SQL identifiers and literals."""


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Render a float as an exact SQL double literal, including NaN and infinity."""
    text = repr(float(value))
    return f"{text}D" if text[-1].isdigit() else f"double('{text}')"
