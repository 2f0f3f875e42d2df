"""Extract a page's main text based on the text length of sliding blocks of lines.

Block length rises sharply at the start of an article and drops to zero at its end.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import or_empty
from lexitally.llm.main_text.markup import Line, DomContext, strip_markup
from lexitally.llm.tasks import ship_library

# Score multiplier, applied once if a region is inside an <article> and once if it contains the title.
_DECLARED_WEIGHT = 4


@dataclass(frozen=True, eq=False)
class _CandidateRegion:
    """The lines in a run of non-empty blocks, and the maximum block length in that run."""

    lines: list[Line]
    peak: int

    @property
    def place(self) -> DomContext:
        return max(self.lines, key=attrgetter("length")).place

    @property
    def titles(self) -> list[Line]:
        return [line for line in self.lines if line.place.in_title]

    @property
    def rank(self) -> tuple[bool, int]:
        n_signals = self.place.in_article + bool(self.titles)
        return (
            n_signals == 2,
            sum(line.length for line in self.lines) * _DECLARED_WEIGHT**n_signals,
        )


@dataclass(frozen=True)
class LineBlocks:
    """Extracts text using blocks of ``window`` lines. Blocks with at least ``surge_chars`` characters are dense."""

    window: int = 3
    surge_chars: int = 80

    def main_text(self, html: str) -> str:
        """Return the top-ranked region (the first on ties), its continuations and any immediately preceding title.

        A continuation has the same container path and either contains a dense block or is inside an ``<article>``.
        """
        regions = list(self._stretches(strip_markup(html)))
        if not regions:
            return ""
        main_region, selected_lines = max(regions, key=attrgetter("rank")), []
        context = main_region.place
        for region, next_region in zip(regions, [*regions[1:], None]):
            extends_main = region.place.path == context.path and (
                region.peak >= self.surge_chars or context.in_article
            )
            if region is main_region or extends_main:
                selected_lines += region.lines
            elif (
                not selected_lines
                and next_region.place.path == context.path
                and not main_region.titles
            ):
                selected_lines += region.titles
        return "\n".join(line.text for line in selected_lines)

    def _stretches(self, lines: list[Line]) -> Iterator[_CandidateRegion]:
        padded = [
            entry
            for line in lines
            for entry in (*[None] * min(line.gap, self.window), line)
        ]
        cumsum = [0, *accumulate(line.length if line else 0 for line in padded)]
        block_lengths = [
            cumsum[min(start + self.window, len(padded))] - cumsum[start]
            for start in range(len(padded))
        ]
        for has_text, run in groupby(
            range(len(block_lengths)), key=lambda start: block_lengths[start] > 0
        ):
            if has_text:
                starts = list(run)
                first = next(
                    start for start in starts if cumsum[start + 1] > cumsum[start]
                )
                region_lines = [line for line in padded[first : starts[-1] + 1] if line]
                yield _CandidateRegion(
                    region_lines, max(block_lengths[start] for start in starts)
                )


DEFAULT_LINE_BLOCKS = LineBlocks()


def extract_main_text(
    pages: DataFrame, blocks: LineBlocks = DEFAULT_LINE_BLOCKS
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` from ``html`` and ``n_chars`` (in code points) for each row.

    The text has one line per HTML block, with character references decoded and whitespace collapsed to single spaces.
    It is empty for null or empty pages and for pages with only links and boilerplate. Rows are processed
    independently, regardless of id, with no shuffle. Empty input returns an empty result.
    """
    ship_library(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (blocks.main_text(html.as_py()) for html in html_batch), pa.string()
        )

    texts = pages.select(
        "page_id",
        "url",
        extract_text(F.make_valid_utf8(or_empty("html"))).alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
