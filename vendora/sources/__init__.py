"""Feeds, CSV staging, warehouse tables, JDBC and CSV export."""
