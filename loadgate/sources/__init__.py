"""Reading and writing the control tables."""

from loadgate.sources.tables import (
    CatalogStore,
    ControlStore,
    GuardError,
    align_to,
    null_required,
    read_table,
)

__all__ = ["CatalogStore", "ControlStore", "GuardError", "align_to", "null_required", "read_table"]
