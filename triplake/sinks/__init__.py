"""Writers: path appends, checked appends, databases and table replacement."""

from triplake.sinks.writers import (
    SchemaMismatchError,
    append_checked,
    drop_old_versions,
    ensure_database,
    publish_managed_table,
    publish_table,
    write_path,
)

__all__ = [
    "SchemaMismatchError",
    "append_checked",
    "drop_old_versions",
    "ensure_database",
    "publish_managed_table",
    "publish_table",
    "write_path",
]
