"""Sources and sinks: landed files, catalog tables, delimited files and relational databases."""
