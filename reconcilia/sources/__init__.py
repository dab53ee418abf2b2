"""Sources and sinks: export tables, delimited text, workbooks, reports."""
