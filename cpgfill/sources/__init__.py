"""Readers for the call tables, site lists and raw BED files."""

from cpgfill.sources.tables import Tables

__all__ = ["Tables"]
