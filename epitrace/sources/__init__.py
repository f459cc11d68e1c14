"""Input tables: declared schemas, typed reads, validation and stored results."""

from epitrace.sources.schemas import SCHEMAS, TABLE_NAMES
from epitrace.sources.tables import SchemaMismatch, Tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "SchemaMismatch", "Tables", "read_table"]
