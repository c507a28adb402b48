"""Tests for termlens."""
