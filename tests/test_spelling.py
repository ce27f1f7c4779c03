"""Tests for the spelling map, compared against a pure Python reference implementation."""

import re
import unicodedata
from collections import Counter

import pytest

from regulars.plans.quality import segment_spelling_map
from tests.compare import assert_same_rows, run_query
from tests.samples import write_tables


def key(spelling: str) -> str:
    return re.sub(
        "[ \t\r\n]+", " ", unicodedata.normalize("NFKC", spelling).lower()
    ).strip(" ")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_every_spelling_maps_to_most_frequent_variant(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    outlet_counts = Counter()
    for brand, tags in run_query(input_dir, "SELECT brand, tags FROM merchants"):
        distinct_tags = {tag.strip(" \t\r\n") for tag in (tags or "").split(",")} - {""}
        outlet_counts.update([("tag", tag) for tag in distinct_tags])
        outlet_counts.update([] if brand is None else [("brand", brand)])
    canonical = {}
    for kind, spelling in sorted(
        outlet_counts, key=lambda variant: (-outlet_counts[variant], variant)
    ):
        canonical.setdefault((kind, key(spelling)), spelling)
    assert_same_rows(
        segment_spelling_map(spark, input_dir),
        [
            (kind, s, n, key(s), canonical[kind, key(s)])
            for (kind, s), n in outlet_counts.items()
        ],
    )


def test_normalizes_case_whitespace_and_combining_accents(spark, tmp_path):
    canonical = "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Sol"
    brands = [
        canonical,
        canonical,
        " CAFE\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\tsol\n",
    ]
    input_dir = write_tables(
        tmp_path, merchants=[(n, b, None) for n, b in enumerate(brands)]
    )
    assert [
        row.canonical for row in segment_spelling_map(spark, input_dir).collect()
    ] == [canonical] * 2
