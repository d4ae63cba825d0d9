"""Tests for the corpus operators. All texts, conversations and PII are synthetic."""
