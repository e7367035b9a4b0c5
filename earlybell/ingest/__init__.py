"""Transform the three raw exports into one clean row per student."""
