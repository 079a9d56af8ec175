"""Structured Streaming jobs that incrementally update warehouse tables as trip files arrive."""
