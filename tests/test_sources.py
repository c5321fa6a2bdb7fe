"""Reading the plain-text region file and parsing it into the dimension."""

from __future__ import annotations

import os
import tempfile

from chargeline.sources.provinces import province_dim, province_dim_conflicts, read_region_text


def test_region_text_file_keeps_order_and_the_last_repeated_code(spark):
    # A made-up region file: a blank line, trailing blanks and one code listed twice.
    lines = ["100 北原", "200 南川  ", "", "300 东岭", "100 北原新区", ""]
    path = os.path.join(tempfile.mkdtemp(prefix="regions-"), "regions.txt")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    text = read_region_text(spark, path)
    assert [(r.line_no, r.line) for r in text.orderBy("line_no").collect()] == list(enumerate(lines, start=1))
    dim = {r.province_code: r.province for r in province_dim(text).collect()}
    assert dim == {"100": "北原新区", "200": "南川", "300": "东岭"}
    conflicts = sorted((r.line_no, r.is_current) for r in province_dim_conflicts(text).collect())
    assert conflicts == [(1, False), (5, True)]
