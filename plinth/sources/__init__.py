"""Readers: Parquet tables and raw text inputs turned into typed DataFrames."""

from plinth.sources.tables import read_table
from plinth.sources.lines import (
    parse_rating_lines,
    parse_point_lines,
    parse_tagged_lines,
    read_text_lines,
)
from plinth.sources.business import BUSINESS_RECORD_SCHEMA, unnest_business_records, read_json_records

__all__ = [
    "read_table",
    "read_text_lines",
    "parse_rating_lines",
    "parse_point_lines",
    "parse_tagged_lines",
    "BUSINESS_RECORD_SCHEMA",
    "unnest_business_records",
    "read_json_records",
]
