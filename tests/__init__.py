"""Tests for the tallymart library."""
