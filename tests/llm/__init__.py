"""Tests for the corpus operators. All hard-coded texts, addresses and labels are synthetic."""
