"""Tests for the marketlens package."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
