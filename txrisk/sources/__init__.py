"""Sources (declared-schema readers) and sinks (reports, importances, run store)."""

from txrisk.sources.tables import (
    TABLE_SCHEMAS,
    Tables,
    feature_names,
    model_feature_names,
    read_table,
)

__all__ = [
    "TABLE_SCHEMAS",
    "Tables",
    "feature_names",
    "model_feature_names",
    "read_table",
]
