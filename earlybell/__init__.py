"""Earlybell: identify at-risk students for daily outreach with Spark."""

__version__ = "0.1.0"
