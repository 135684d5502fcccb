"""Column expressions shared by the operators (all JVM-side built-ins)."""

from txrisk.functions.columns import (
    CLASS_CODES,
    CLASS_NAMES,
    class_code,
    class_name,
    f1_expr,
    normalized_class,
    ordered_key,
    ratio,
    row_fingerprint,
)

__all__ = [
    "CLASS_CODES",
    "CLASS_NAMES",
    "class_code",
    "class_name",
    "f1_expr",
    "normalized_class",
    "ordered_key",
    "ratio",
    "row_fingerprint",
]
