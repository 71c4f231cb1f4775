"""Sources and sinks: tables, text files and change-log streams."""
