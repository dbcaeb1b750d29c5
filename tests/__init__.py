"""Tests for the socialmart library."""
