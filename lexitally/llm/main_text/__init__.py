"""Main text extraction from web pages using line-block text density."""

from lexitally.llm.main_text.line_blocks import LineBlocks, extract_main_text

__all__ = ["LineBlocks", "extract_main_text"]
