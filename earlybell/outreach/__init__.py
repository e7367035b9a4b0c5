"""Student outreach assignment, scheduling and response tracking."""
