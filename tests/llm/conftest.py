"""Fixtures shared by the tests of corpus jobs."""

from __future__ import annotations

import pytest

from tests.llm.made_up import documents


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()
