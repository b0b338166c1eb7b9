"""Tests for the curate library."""
