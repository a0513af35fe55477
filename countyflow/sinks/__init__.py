"""Writers: CSV export, year-partitioned tables, catalog publishing, incremental loads."""
from countyflow.sinks.writers import (
    export_csv,
    materialize,
    scratch_folder,
    scratch_root,
    source_signature,
    stored_once,
    write_table,
    write_year_partitions,
)
from countyflow.sinks.year_store import load_missing_years

__all__ = [
    "export_csv",
    "load_missing_years",
    "materialize",
    "scratch_folder",
    "scratch_root",
    "source_signature",
    "stored_once",
    "write_table",
    "write_year_partitions",
]
