"""Schema checks and role-based column lookup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

# Case-insensitive aliases of each descriptive role, in priority order.
MEASURE_ALIASES: dict[str, tuple[str, ...]] = {
    "delivery_time": (
        "deliverytime",
        "tiempodeentrega",
        "tiempos_entrega",
        "tiempo_entrega",
        "delivery_time",
        "delivery",
    ),
    "advertising": ("publicidad", "ad", "ads", "advertising"),
    "sales": ("ventas", "sales"),
    "age": ("edad", "age", "edades"),
}


def require_columns(df: DataFrame, required: Iterable[str], what: str = "table") -> None:
    """Fail with one error naming every required column the table lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when a stage leaves no rows (`isEmpty` stops at the first row found)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows left")


def find_column(columns: Sequence[str], aliases: Sequence[str]) -> str | None:
    """The column equal, ignoring case, to the first alias that matches any column."""
    by_lower: dict[str, str] = {}
    for name in columns:
        by_lower.setdefault(name.lower(), name)
    for alias in aliases:
        if alias.lower() in by_lower:
            return by_lower[alias.lower()]
    return None


def resolve_columns(
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]] = MEASURE_ALIASES,
    roles: Sequence[str] | None = None,
    required: bool = False,
) -> dict[str, str | None]:
    """Map each role to the table column that plays it, by alias list order.

    With `required`, a role without a matching column is an error naming it.
    """
    found = {role: find_column(columns, aliases[role]) for role in (roles or list(aliases))}
    if required:
        missing = [role for role, col in found.items() if col is None]
        if missing:
            raise ValueError(f"no column found for role(s): {', '.join(missing)}")
    return found
