"""Jobs: each reads its source tables from a folder by name and returns a DataFrame.

Every job takes (spark, tables_dir), where tables_dir holds the source tables
as `<name>.parquet`.  Jobs that write layers put them in a fresh folder under
the session's shared checkpoint directory.
"""
