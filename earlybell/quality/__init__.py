"""Data quality reporting: repairs made during cleaning, records dropped by joins, and remaining anomalies."""
