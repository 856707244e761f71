"""Structured Streaming jobs: history elements read as a stream keep the
loaded tables and their aggregates current, surviving restarts."""
