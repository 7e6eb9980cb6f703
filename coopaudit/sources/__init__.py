"""Table catalog, readers and writers."""

from coopaudit.sources.tables import Tables

__all__ = ["Tables"]
