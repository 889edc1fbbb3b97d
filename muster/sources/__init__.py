"""Data sources and sinks: input tables, landed files, warehouse tables and CSV extracts."""
