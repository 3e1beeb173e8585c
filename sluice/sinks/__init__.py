"""Writers for the output formats the analyses publish: header-less CSV
part files, ``(key,value)`` text lines and keyed JSON lines."""

from sluice.sinks.writers import write_csv, write_keyed_json, write_table, write_tuple_text

__all__ = ["write_csv", "write_keyed_json", "write_table", "write_tuple_text"]
