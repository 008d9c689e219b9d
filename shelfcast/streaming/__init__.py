"""Structured Streaming jobs that incrementally update tables as sales, score and correction files arrive."""
