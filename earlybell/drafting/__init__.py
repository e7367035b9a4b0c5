"""Generate facilitator summaries and parent messages with a drafting service or from templates."""
