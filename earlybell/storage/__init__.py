"""Result storage: the shared workspace, keyed tables and spreadsheet files."""
