"""Writers: Parquet result tables and plain text exports."""

from plinth.sinks.writers import (
    write_table,
    read_back,
    export_table_text,
    export_hits,
    export_pairs,
    export_ids,
    export_vertices,
    export_point_pair,
    export_id_lists,
    export_counts,
)

__all__ = [
    "write_table",
    "read_back",
    "export_table_text",
    "export_hits",
    "export_pairs",
    "export_ids",
    "export_vertices",
    "export_point_pair",
    "export_id_lists",
    "export_counts",
]
