"""Tests for the corpus operators. All texts, addresses and labels they build are synthetic."""
