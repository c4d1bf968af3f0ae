"""Incremental jobs over device exports as they arrive."""
