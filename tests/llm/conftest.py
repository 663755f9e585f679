"""Fixtures for the text operator tests."""

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture
def no_python_in_tasks(monkeypatch):
    """Fail the test if a Python function is serialized for the executors."""
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda *_: pytest.fail("Python code was sent to the tasks"),
    )
