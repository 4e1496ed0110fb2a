"""Human-readable labels for the quality classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display text per severity class, as shown in the data explorer and its CSV
# download: an emoji, one space, a word. Anything else (or NULL) is unknown.
STATUS_LABELS = {
    "on_time": "🟢 On-time",
    "delayed": "🟡 Delayed",
    "invalid_location": "🔴 Invalid",
}
UNKNOWN_LABEL = "⚪ Unknown"


def status_label(severity: Column) -> Column:
    """Map ``data_quality_severity`` to its display label."""
    expr = None
    for value, label in STATUS_LABELS.items():
        expr = (F.when if expr is None else expr.when)(severity == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_LABEL))
