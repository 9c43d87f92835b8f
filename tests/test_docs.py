"""Test that every CLI job is documented on a domain's page."""

import re
from pathlib import Path

import pytest

from tallyhouse.cli import PLANS, QUERY_MODULES, STREAMING_JOBS, discover_queries


def names_on_page(domain):
    doc_path = Path(__file__).parents[1] / "docs" / f"{domain}.md"
    return set(re.findall(r"`([\w-]+)`", doc_path.read_text(encoding="utf-8")))


@pytest.mark.parametrize("domain", QUERY_MODULES)
def test_all_queries_are_documented(domain):
    assert set(discover_queries(QUERY_MODULES[domain])) <= names_on_page(domain)


def test_all_plans_and_streaming_jobs_are_documented():
    assert {*PLANS, *STREAMING_JOBS} <= set().union(
        *map(names_on_page, [*QUERY_MODULES, "operations"])
    )
