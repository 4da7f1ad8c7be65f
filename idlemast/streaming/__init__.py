"""Structured Streaming jobs that incrementally update tables as exports, deals and lease changes arrive."""
