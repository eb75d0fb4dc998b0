"""Sources and sinks: document scans, CSV staging, warehouse tables and JDBC export."""
