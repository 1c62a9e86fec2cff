"""Sources and sinks: raw tables, delimited and JSON line parsing, quarantine, text and JDBC."""
