"""Sources and sinks: declared-schema table readers, JDBC extracts, workbooks and dataset writers."""
