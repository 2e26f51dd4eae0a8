"""Readers for the stored tables and feeds, the request-body decoder, and sinks."""

from badgelog.sources.tables import read_table, read_stream, table_path, Tables
from badgelog.sources.bodies import parse_scan_bodies, decoded_requests

__all__ = ["read_table", "read_stream", "table_path", "Tables", "parse_scan_bodies",
           "decoded_requests"]
