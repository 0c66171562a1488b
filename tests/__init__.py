"""Library tests. Sample data is read from ``sf0.001`` and ``sf0.01`` under ``TEST_DATA_DIR``."""

import pytest

pytest.register_assert_rewrite("tests.support")
