"""Detect benchmark contamination in documents using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The minimum k-gram hash in each sliding span of words is selected as a fingerprint. Identical spans select the same
fingerprint, so every shared window is guaranteed to match even though most k-grams are never looked up. Each match
is expanded to its surrounding windows, which are verified against the benchmark word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is a fixed number of
consecutive words from a benchmark item; a shorter item forms a single window.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import ascii_lower, let, or_empty
from lexitally.operators.skew import broadcast_if_small, lookup_join
from lexitally.workspace import materialize

WINDOW_WORDS = 10
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_GRAM_WORDS = 5
# Pack each k-gram's position into the low bits of its hash, so a single min yields both the hash and its position.
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class WinnowingFingerprinter:
    """Selects fingerprints so that any ``span`` consecutive words contain at least one."""

    span: int

    @property
    def gram_words(self) -> int:
        """Number of words per k-gram."""
        return min(self.span, _GRAM_WORDS)

    def fingerprints(self, words: Column) -> Column:
        """Return the selected k-grams as structs of ``fingerprint`` and 0-based ``position``. Ties go to the first."""
        grams_per_span = self.span - self.gram_words + 1

        def hash_gram(_: Column, start: Column) -> Column:
            return F.xxhash64(
                F.lit(self.span),
                *[words[start + offset] for offset in range(self.gram_words)],
            )

        def sliding_min(packed_hashes: Column) -> Column:
            spans = _window_starts(packed_hashes, grams_per_span)
            return F.transform(
                spans,
                lambda _, start: F.array_min(
                    F.slice(packed_hashes, start + 1, grams_per_span)
                ),
            )

        def select_fingerprints(hashes: Column) -> Column:
            def to_struct(packed_hash: Column) -> Column:
                position = packed_hash.bitwiseAND(_POSITION_MASK).cast("int")
                return F.struct(
                    hashes[position].alias("fingerprint"), position.alias("position")
                )

            packed = F.transform(
                hashes,
                lambda value, position: value.bitwiseAND(~_POSITION_MASK) + position,
            )
            return F.transform(
                (
                    F.array_distinct(let(packed, sliding_min))
                    if grams_per_span > 1
                    else packed
                ),
                to_struct,
            )

        return let(
            F.transform(_window_starts(words, self.gram_words), hash_gram),
            select_fingerprints,
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and ``contaminated`` for each row.

    A word counts as a hit if it falls within a match of any window from ``benchmark`` (``item_id``, ``text``).
    ``item_ids`` lists the matching items in ascending order, and ``passages`` lists the runs of hit words as
    0-based ``start`` and exclusive ``end``. Null texts have no words. Duplicate item ids are listed once, and
    items with a null id produce hits but are not listed. Each document row is evaluated independently, regardless
    of its id. An empty benchmark flags nothing, and empty input returns an empty result.
    """
    doc_rows, matches = _scan(docs, benchmark, window_words)
    hit_positions = F.coalesce("hit_words", F.array())
    return doc_rows.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        let(hit_positions, _positions_to_spans).alias("passages"),
        (F.size(hit_positions) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated."""
    doc_rows, matches = _scan(docs, benchmark, window_words)
    contaminated_keys = materialize(
        doc_rows.join(matches, "row", "semi").select("doc_id", "text_hash").distinct()
    )
    join_condition = F.expr(
        "docs.doc_id <=> leaked.doc_id AND xxhash64(docs.text) = leaked.text_hash"
    )
    return docs.alias("docs").join(
        broadcast_if_small(contaminated_keys).alias("leaked"), join_condition, "anti"
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Scan the texts once and return all documents and their verified matches, both keyed by a ``row`` id."""
    windows = materialize(_windows(benchmark, window_words))
    fingerprinters = _build_fingerprinters(windows, window_words)
    fingerprints = [
        fingerprinter.fingerprints(F.col("words")) for fingerprinter in fingerprinters
    ]
    grams = (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _extract_words().alias("words"),
        )
        .withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "n_words": F.size("words").cast("long"),
            }
        )
        .select("*", F.posexplode_outer(F.concat(*fingerprints)).alias("nth", "gram"))
    )
    # Keep the words that any window containing the k-gram could cover. Codegen only slices rows that pass the filter.
    lead = F.least(F.col("gram.position"), F.lit(window_words))
    context = F.slice("words", F.col("gram.position") - lead + 1, lead + window_words)
    grams = grams.select(
        *["row", "doc_id", "text_hash", "n_words", "gram.*"],
        (F.zeroifnull("nth") == 0).alias("heads_row"),
        lead.alias("lead"),
        context.alias("context"),
    )
    joined = lookup_join(
        grams,
        materialize(_build_fingerprint_index(windows, fingerprinters)),
        ["fingerprint"],
        "left",
    )
    hits = materialize(joined.filter("heads_row OR shapes IS NOT NULL"))
    return hits.filter("heads_row").select(
        "row", "doc_id", "text_hash", "n_words"
    ), _verify_fingerprint_hits(hits, windows)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark window as a ``phrase``, with the ``item_ids`` that contain it."""
    items = benchmark.select("item_id", _extract_words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrase = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    windows = items.withColumn("start", F.explode(starts))
    return windows.groupBy(phrase.alias("phrase")).agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _build_fingerprinters(
    windows: DataFrame, window_words: int
) -> list[WinnowingFingerprinter]:
    """Build a fingerprinter for full windows and one per power-of-two length bucket of short items, longest first."""
    lengths = windows.select(F.size(F.split("phrase", " ")).alias("length")).filter(
        F.col("length") < window_words
    )
    min_spans = (
        lengths.groupBy(F.floor(F.log2("length")))
        .agg(F.min("length").alias("span"))
        .collect()
    )
    return [
        WinnowingFingerprinter(span)
        for span in sorted(
            [window_words, *(row.span for row in min_spans)], reverse=True
        )
    ]


def _build_fingerprint_index(
    windows: DataFrame, fingerprinters: list[WinnowingFingerprinter]
) -> DataFrame:
    """Map each fingerprint to its ``shapes``: the distinct pairs of window ``length`` and ``offset`` in the window.

    The number of shapes stays small however many windows share a fingerprint, so common k-grams cause no join fan-out.
    """
    words = F.col("words")
    first_grams = [
        F.get(fingerprinter.fingerprints(words), 0) for fingerprinter in fingerprinters
    ]
    grams = windows.select(F.split("phrase", " ").alias("words")).withColumn(
        "gram", F.coalesce(*first_grams)
    )
    shape = F.struct(
        F.col("gram.position").alias("offset"), F.size(words).alias("length")
    )
    return grams.groupBy("gram.fingerprint").agg(F.collect_set(shape).alias("shapes"))


def _verify_fingerprint_hits(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify hits by exact phrase match and return the sorted ``hit_words`` positions and ``item_ids`` per ``row``."""
    start = F.col("position") - F.col("offset")
    aligned_hits = hits.select(
        "row", "position", "lead", "context", F.inline("shapes")
    ).filter(start >= 0)
    candidates = aligned_hits.select(
        "row",
        F.sequence(start, start + F.col("length") - 1).alias("covered"),
        F.array_join(
            F.slice("context", F.col("lead") - F.col("offset") + 1, F.col("length")),
            " ",
        ).alias("phrase"),
    )

    def union_agg(col_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name))))

    matches = lookup_join(candidates, windows, ["phrase"])
    return matches.groupBy("row").agg(
        union_agg("covered").alias("hit_words"), union_agg("item_ids").alias("item_ids")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(or_empty("text")), F.lit(WORD_PATTERN), 0)


def _window_starts(values: Column, width: int) -> Column:
    """Return the first element of each full sliding window of size ``width``."""
    return F.slice(values, 1, F.greatest(F.size(values) - width + 1, F.lit(0)))


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
