"""Tests for the tunemill library."""
