"""Sources and sinks: raw tables, CSV exports, JDBC and the layered catalog."""
