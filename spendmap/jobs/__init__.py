"""Jobs that connect operators to storage. All paths, tables and databases are parameters."""
