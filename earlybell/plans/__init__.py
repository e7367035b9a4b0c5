"""End-to-end pipelines that combine ingestion, scoring, drafting and persistence."""
