"""Load the shared fixtures as a plugin so they are registered once per process across all test directories."""

import pytest


def pytest_configure(config: pytest.Config) -> None:
    config.pluginmanager.import_plugin("tests.fixtures")
