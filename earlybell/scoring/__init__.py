"""Risk scoring, with variants for sensitivity analysis."""
