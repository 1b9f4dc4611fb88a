"""Table schemas and readers."""

from ledgerflow.sources.schemas import DECLARED
from ledgerflow.sources.tables import read_table, read_tables

__all__ = ["DECLARED", "read_table", "read_tables"]
