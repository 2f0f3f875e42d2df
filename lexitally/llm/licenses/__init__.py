"""License detection by sentence matching (German, Manabe and Inoue, ASE 2010)."""

from lexitally.llm.licenses.scanner import scan_licenses

__all__ = ["scan_licenses"]
