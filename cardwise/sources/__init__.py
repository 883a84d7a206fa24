"""Readers and writers: files, catalog tables, JDBC databases and load targets."""
from cardwise.sources.jdbc import (
    JdbcConnection,
    import_jdbc_to_files,
    read_jdbc_query,
    read_jdbc_table,
    write_jdbc_append,
    write_jdbc_overwrite,
)
from cardwise.sources.tables import (
    from_rows,
    read_table,
    table_exists,
    write_table_append,
    write_table_overwrite,
)
from cardwise.sources.targets import CatalogTarget, JdbcTarget, LoadTarget, PathTarget

__all__ = [
    "CatalogTarget", "JdbcConnection", "JdbcTarget", "LoadTarget", "PathTarget",
     "from_rows", "import_jdbc_to_files",
    "read_jdbc_query", "read_jdbc_table", "read_table",
    "table_exists", "write_jdbc_append", "write_jdbc_overwrite",
     "write_table_append",
    "write_table_overwrite",
]
