"""Data sources and storage: CSV deliveries, extracts and warehouse tables."""
