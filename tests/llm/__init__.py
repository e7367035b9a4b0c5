"""Tests for the corpus operators. All documents they build are synthetic."""
