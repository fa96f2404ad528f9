"""Tests of the library. TEST_DATA_DIR names the folder that holds the sample dumps."""

import pytest

pytest.register_assert_rewrite("tests.compare")
