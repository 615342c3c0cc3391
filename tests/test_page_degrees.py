"""Tests that page degrees are exact for edge-case names and hash collisions, and that links are shuffled as IDs."""

import re

import pytest
from pyspark.sql import functions as F

from quadrille.operators.links import compute_page_degrees
from quadrille.sources.tables import SCHEMAS
from tests.support import assert_rows, get_physical_plan

LINKS = [
    *map(tuple, ["AB", "AB", "AB", "AC", "AA", "BA", "CC", "CC", "DB", "AE"]),
    *[("A", None), (None, "B"), (None, None), ("", "")] * 2,
]
EXPECTED_DEGREES = [
    ("A", 8, 2, 5, 2, 1),
    ("B", 1, 6, 1, 3, 0),
    ("C", 2, 3, 1, 2, 2),
    ("D", 1, 0, 1, 0, 0),
    ("E", 0, 1, 0, 1, 0),
    ("", 2, 2, 1, 1, 2),
    (None, 4, 4, 2, 2, 0),
]


@pytest.fixture
def links(spark):
    return spark.createDataFrame(LINKS, SCHEMAS["link_pairs"])


def test_handles_duplicates_self_links_and_null_or_empty_names(links):
    assert_rows(compute_page_degrees(links), EXPECTED_DEGREES)


def test_hash_collisions_do_not_merge_pages(links, monkeypatch):
    monkeypatch.setattr(
        "quadrille.operators.page_ids.fingerprint", lambda name: F.xxhash64(name) % 2
    )
    assert_rows(compute_page_degrees(links), EXPECTED_DEGREES)


def test_handles_unique_links_and_empty_input(links):
    assert_rows(
        compute_page_degrees(links.filter("src = 'D'")),
        [("D", 1, 0, 1, 0, 0), ("B", 0, 1, 0, 1, 0)],
    )
    assert_rows(compute_page_degrees(links.filter("src = 'E'")), [])


def test_links_are_shuffled_once_as_ids(links):
    plan = get_physical_plan(compute_page_degrees(links))
    assert re.findall(r"Exchange hashpartitioning\(src#\d+(L?), dst#\d+(L?)", plan) == [
        ("L", "L")
    ]
