"""Streaming reports: curated stores and reports kept current as rows arrive."""
