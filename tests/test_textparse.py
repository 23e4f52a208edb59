"""Raw BED text: first lines, extra columns, decimals, carriage returns and bad lines."""

from __future__ import annotations

import fixtures
from cpgfill.operators import textparse
from cpgfill.plans import deliveries
from cpgfill.plans.context import NoSampleFiles

import datetime
import pytest


def _line(*fields):
    return "\t".join(str(f) for f in fields)


def _data(chr_, start, strand, cov, pct, extra=()):
    return _line(chr_, start, start + 1, ".", cov, strand, start, start + 1, "0,0,0", cov, pct, *extra)


# Made-up raw files for the test: headers, data, and broken lines of each kind.
LINES = [
    ("a.bed", 1, 'track name="a" description="per-strand calls"'),
    ("a.bed", 2, _data("chr1", 100, "+", 10, 80)),
    ("a.bed", 3, _data("Chr1", 101, "-", 12, "80.5")),
    ("a.bed", 5, _data("CHR1", 200, "+", 7, 10, extra=("x", "y")) + "\r"),
    ("a.bed", 6, ""),
    ("a.bed", 7, "# a comment"),
    ("a.bed", 8, "chr1\t300\t301\t.\t5\t+"),
    ("a.bed", 9, _data("chr1", 400, "+", 5, "NA")),
    ("b c.bed", 10, _data("chr2", 50, "+", 9, 90)),
    ("b c.bed", 11, _data("chr2", 51, "-", 9, 70)),
]


@pytest.fixture(scope="module")
def lines(spark):
    from cpgfill import schemas
    return spark.createDataFrame(LINES, schemas.BED_LINES)


def test_first_line_skipped_even_if_data(lines):
    parsed = {(r.source_sample, r.line_no) for r in textparse.parse_lines(lines).collect()}
    assert ("b c", 10) not in parsed
    assert ("a", 1) not in parsed


def test_good_lines(lines):
    rows = {(r.source_sample, r.line_no): r for r in textparse.parse_lines(lines).collect()}
    assert sorted(rows) == [("a", 2), ("a", 3), ("a", 5), ("b c", 11)]
    assert rows[("a", 3)].percent_methylated == 80.5
    assert rows[("a", 5)].chr == "1" and rows[("a", 5)].coverage == 7
    assert rows[("b c", 11)].strand == "-"


def test_quarantine_reasons(lines):
    got = {r.line_no: r.reason for r in textparse.quarantine_lines(lines).collect()}
    assert got == {6: "empty", 7: "comment", 8: "too_few_fields", 9: "bad_number"}


def test_parsed_and_quarantined_cover_every_line(lines):
    n_first = textparse.first_lines(lines).count()
    total = textparse.parse_lines(lines).count() + textparse.quarantine_lines(lines).count() + n_first
    assert total == len(LINES)


def test_file_selection(spark):
    from cpgfill import schemas
    t = datetime.datetime(2026, 5, 1)
    # Made-up folder listing.
    listing = spark.createDataFrame([
        ("/in/2026-05/embed_1.bed", "embed_1.bed", t), ("/in/2026-05/a.bedgraph", "a.bedgraph", t),
        ("/in/2026-05/a.bed.gz", "a.bed.gz", t), ("/in/old/x_T.bed", "x_T.bed", t),
        ("/in/2026-05/README.txt", "README.txt", t)], schemas.INPUT_FILES)
    assert {r.source_sample for r in deliveries.select_call_files(listing).collect()} == {"embed_1", "x_T"}
    assert {r.source_sample for r in deliveries.select_call_files(listing, "_T,nomatch").collect()} == {"x_T"}
    with pytest.raises(NoSampleFiles):
        deliveries.select_call_files(listing, "zzz")


def test_only_one_carriage_return_and_no_oversized_number(spark):
    good = "chr1\t10\t11\t.\t5\t+\t10\t11\t0,0,0\t5\t50"
    lines = ["header", good + "\r", good + "\r\r", good.replace("\t10\t11\t.", "\t12345678901234567890\t11\t.")]
    df = spark.createDataFrame([("a.bed", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    assert [r.line_no for r in textparse.parse_lines(df).collect()] == [1]
    assert {r.line_no: r.reason for r in textparse.quarantine_lines(df).collect()} == {2: "bad_number", 3: "bad_number"}
