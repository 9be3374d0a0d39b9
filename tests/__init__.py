"""Tests for textmill."""
