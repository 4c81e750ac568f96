"""Table schemas, loaders and file sources and sinks."""

from fabscope.sources.tables import SCHEMAS, read_table, distinct_rows
