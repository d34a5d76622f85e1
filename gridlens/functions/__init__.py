"""Column expressions shared by the operators."""

from gridlens.functions.columns import (
    clip,
    finite_or_null,
    is_finite,
    join_on_keys,
    ntz_epoch_seconds,
    parse_ntz,
    sum0,
)

__all__ = ["clip", "finite_or_null", "is_finite", "join_on_keys", "ntz_epoch_seconds", "parse_ntz", "sum0"]
