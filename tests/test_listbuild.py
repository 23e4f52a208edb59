"""Site and exclusion lists come out alike however the input is cut into blocks. The sequences are made up."""

from __future__ import annotations

from cpgfill import schemas
from cpgfill.operators import listbuild


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sites_across_line_and_block_breaks(spark):
    text = ["CGCG", ">Chr1 first", "aC", "", "g\r", "CG", ">2\tsecond", "GC", ">x", "G", ">chr1", "NNcg", "C" * 250 + "G"]
    lines = spark.createDataFrame(list(enumerate(text)), schemas.ASSEMBLY_LINES)
    want = [("1", 1, 3), ("1", 2, 4), ("1", 3, 5), ("1", 253, 255)]
    for size in (1, 2, 5, 1000):
        assert _rows(listbuild.sites_of_assembly(lines, lines_per_block=size)) == want


def test_regions_reach_over_buckets(spark):
    sites = spark.createDataFrame([(i, "1", s, s + 2) for i, s in enumerate([0, 9, 500, 999, 2000])], schemas.SITES)
    regions = spark.createDataFrame([
        (1, "chr1", 5, 1000, "repeat", None), (2, "1", 20, 30, "repeat", None), (3, "1", 10, 11, "snp", None),
        (4, "1", 2000, 2000, "snp", None), (5, "1", 0, 9000, "gene", None)], schemas.REGIONS)
    want = [("1", 9, ["repeat", "snp"]), ("1", 500, ["repeat"]), ("1", 999, ["repeat"])]
    for width in (10, 100_000):
        assert _rows(listbuild.sites_in_regions(sites, regions, bucket_width=width)) == want
