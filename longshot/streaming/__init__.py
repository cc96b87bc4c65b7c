"""Incremental refreshes of the warehouse tables on Structured Streaming."""
