"""Structured Streaming jobs over broker records: metric refresh, windowed sums,
enrichment, de-duplication and table replay."""
