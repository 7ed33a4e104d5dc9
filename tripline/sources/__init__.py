"""Reading landed inputs: trip files, their footers and the zone lookup."""

from tripline.sources.landed import (
    conform_raw_rows,
    file_schemas,
    footer_rows,
    read_landed_files,
    with_source_row,
)
from tripline.sources.zones import read_zone_csv, scan_zone_csv
from tripline.sources.drift import check_schema_drift, footer_errors

__all__ = [
    "conform_raw_rows",
    "file_schemas",
    "footer_rows",
    "read_landed_files",
    "with_source_row",
    "read_zone_csv",
    "scan_zone_csv",
    "check_schema_drift",
    "footer_errors",
]
