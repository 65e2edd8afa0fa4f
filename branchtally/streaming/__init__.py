"""Live tables and reports, updated incrementally with Structured Streaming as sales arrive."""
