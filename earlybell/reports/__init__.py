"""Lists, summaries and exports for facilitators and management."""
