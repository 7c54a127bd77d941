"""Readers and writers for raw inputs, stored projections and outputs."""

from clickpath.sources.readers import (
    conform_projection,
    load_clickstream,
    load_purchases,
    read_csv_gz,
    read_parquet,
    read_raw_clickstream,
    read_raw_purchases,
    scan_projection,
    type_clickstream,
    type_purchases,
)
from clickpath.sources.writers import (
    path_exists,
    publish,
    require_absent,
    require_inputs,
    write_atomically,
    write_parquet,
    write_partitioned,
)

__all__ = [
    "conform_projection",
    "load_clickstream",
    "load_purchases",
    "path_exists",
    "publish",
    "read_csv_gz",
    "read_parquet",
    "read_raw_clickstream",
    "read_raw_purchases",
    "require_absent",
    "require_inputs",
    "scan_projection",
    "type_clickstream",
    "type_purchases",
    "write_atomically",
    "write_parquet",
    "write_partitioned",
]
