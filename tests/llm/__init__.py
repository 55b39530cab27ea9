"""Tests for the text preprocessing operators. All texts in these tests are synthetic."""
