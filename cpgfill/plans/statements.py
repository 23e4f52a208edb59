"""Plain-SQL statements of what the jobs compute, used to test them on small data.

Each statement runs over the input tables registered as views under their own
names. The shared gap-filling chain lives in ``sql/gap_chain.sql``; a statement for
one table of that chain selects from the common table expression of that name.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Tables of the chain whose statement is the chain itself.
CHAIN_TABLES = ["latest_calls", "collapse_strands", "observed_sites", "usable_sites", "aligned_sites",
                "missing_sites_fast", "missing_sites_ml", "fast_impute_run"]


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _replace_section(chain: str, name: str, body: str) -> str:
    start = chain.index(f"-- section {name}\n")
    end = chain.index(f"-- end {name}\n") + len(f"-- end {name}\n")
    return chain[:start] + body.strip() + ",\n" + chain[end:]


def chain_sql(final_select: str, sections: dict[str, str] | None = None) -> str:
    """The gap-filling chain followed by a final SELECT over its tables.

    ``sections`` replaces named stages of the chain (``latest_calls`` or
    ``observed_sites``) with other definitions of the same table.
    """
    chain = _read("gap_chain")
    for name, body in (sections or {}).items():
        chain = _replace_section(chain, name, body)
    return chain + "\n" + final_select


# Calls parsed from raw text lines, in place of the typed call table.
RAW_CALLS = """
latest_calls AS (
  SELECT DISTINCT source_sample, chr, start, "end", strand, coverage, percent_methylated FROM parsed
)"""

# Every call its own site, in place of merged sites.
UNMERGED_OBSERVED = """
unmerged AS (
  SELECT source_sample, chr, start, strand, percent_methylated AS avg, source_sample AS sample,
         coverage AS total_coverage FROM latest_calls
),
unmerged_ranks AS (
  SELECT source_sample, total_coverage,
         row_number() OVER (PARTITION BY source_sample ORDER BY total_coverage) - 1 AS pos,
         count(*) OVER (PARTITION BY source_sample) AS m
  FROM unmerged WHERE total_coverage IS NOT NULL
),
unmerged_caps AS (
  SELECT source_sample, max(total_coverage) FILTER (WHERE pos = (999 * (m - 1) + 500) // 1000) AS cap
  FROM unmerged_ranks GROUP BY source_sample
),
unmerged_capped AS (
  SELECT u.*, k.cap, u.total_coverage - k.cap AS over FROM unmerged u LEFT JOIN unmerged_caps k USING (source_sample)
),
observed_sites AS (
  SELECT * FROM unmerged_capped
  QUALIFY row_number() OVER (PARTITION BY source_sample, chr, start
                             ORDER BY total_coverage DESC NULLS LAST, avg DESC NULLS LAST, strand DESC NULLS LAST) = 1
)"""


def _raw_chain(final_select: str) -> str:
    parsed = _read("parsed_lines").strip()
    assert parsed.startswith("-- ")
    body = parsed.split("\n", 1)[1].lstrip(", \n")
    return chain_sql(final_select, {"latest_calls": body + ",\n" + RAW_CALLS})


RAW_TEXT = ["bed_text_parse", "bed_line_quarantine", "streaming_raw_parse"]
VARIANTS = {
    "raw_file_impute_run": lambda: _raw_chain("SELECT * FROM fast_impute_run"),
    "unmerged_fast_impute_run": lambda: chain_sql("SELECT * FROM fast_impute_run",
                                                  {"observed_sites": UNMERGED_OBSERVED}),
}


def statement(name: str) -> str:
    """The full SQL statement for one table or report."""
    if name in CHAIN_TABLES:
        return chain_sql(f"SELECT * FROM {name}")
    if name in VARIANTS:
        return VARIANTS[name]()
    if name in RAW_TEXT:
        return _raw_chain(_read(name))
    return chain_sql(_read(name))


def available() -> list[str]:
    """Names that have a statement."""
    extra = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in ("gap_chain", "parsed_lines"))
    return CHAIN_TABLES + extra + sorted(VARIANTS)
