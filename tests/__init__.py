"""Tests for the mailweave library."""
