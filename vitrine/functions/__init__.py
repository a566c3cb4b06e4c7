"""Column expressions shared by the operators."""

from vitrine.functions.exprs import (
    div_or_null,
    div_or_zero,
    finite_or_zero,
    safe_share,
    sum_or_zero,
)

__all__ = ["div_or_null", "div_or_zero", "finite_or_zero", "safe_share", "sum_or_zero"]
