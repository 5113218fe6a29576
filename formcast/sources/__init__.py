"""Data sources and sinks: the landing zone, warehouse tables, CSV exports and relational databases."""
