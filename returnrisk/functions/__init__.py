"""Column expressions shared by the operators (all JVM-side built-ins)."""

from returnrisk.functions.columns import (
    category_key,
    epoch_micros,
    is_missing,
    return_label,
    split_hash,
)

__all__ = ["category_key", "epoch_micros", "is_missing", "return_label", "split_hash"]
