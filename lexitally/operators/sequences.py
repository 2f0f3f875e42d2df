"""N-gram counting: adjacent word pairs (bigrams) and frequent phrases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer, word_windows
from lexitally.operators.counting import grand_total
from lexitally.operators.ordering import with_previous
from lexitally.operators.skew import fits_broadcast, lookup_join
from lexitally.workspace import materialize

PAIR = ("first_word", "second_word")
_LINE = ("file_id", "line_no")

# Minimum support is one occurrence per this many words, which also caps the number of frequent phrases per length.
PHRASE_RARITY = 100_000
# The equivalent bound for words whose totals are looked up when the full vocabulary is too large to broadcast.
COMMON_WORD_RARITY = 1_000_000


def pairs_within_lines(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, ``first_word`` and ``second_word`` for each bigram within a line."""
    return (
        _windows(lines, tokenizer, 2, keep)
        .filter(F.col("w1").isNotNull())
        .toDF(*keep, *PAIR)
    )


def count_word_pairs(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Count bigrams, including those that span lines of the same file. Duplicate (resent) lines count once.

    The text is rescanned to avoid shuffling it. The first scan keeps only each line's first and last word,
    to build cross-line pairs and detect duplicate lines. Duplicates are counted separately, with each of
    n copies weighted 1/n, so that all other pairs are shuffled only once.
    """
    lines = lines.select(*_LINE, "value")
    words = tokenizer.words("value")
    boundary_words = lines.filter(tokenizer.has_words("value")).select(
        *_LINE, words[0].alias("opening"), F.element_at(words, -1).alias("closing")
    )
    line_summaries = materialize(
        boundary_words.groupBy(boundary_words.columns).agg(F.count("*").alias("copies"))
    )
    cross_line_pairs = (
        with_previous(
            line_summaries, ["file_id"], "line_no", F.col("closing"), "first_word"
        )
        .filter(F.col("first_word").isNotNull())
        .select("first_word", F.col("opening").alias("second_word"))
    )
    flagged_lines = lookup_join(
        lines,
        line_summaries.filter("copies > 1").select(*_LINE, "copies"),
        _LINE,
        "left",
    )

    # One string is cheaper to shuffle than two, and a space is a safe delimiter because words never contain one.
    pair = F.concat_ws(" ", *PAIR).alias("pair")
    unique_line_pairs = pairs_within_lines(
        flagged_lines.filter(F.isnull("copies")), tokenizer
    )
    deduped_counts = (
        pairs_within_lines(
            flagged_lines.filter(F.isnotnull("copies")), tokenizer, ["copies"]
        )
        .groupBy(pair, "copies")
        .count()
        .select("pair", F.expr("count div copies").alias("count"))
    )
    counts = (
        unique_line_pairs.union(cross_line_pairs)
        .select(pair, F.lit(1).alias("count"))
        .union(deduped_counts)
    )
    word_cols = [
        F.substring_index("pair", " ", index).alias(name)
        for name, index in zip(PAIR, (1, -1))
    ]
    return (
        counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .select(*word_cols, "count")
    )


def with_lift(pairs: DataFrame) -> DataFrame:
    """Add ``lift``, the ratio of a pair's observed count to its expected count if its words were independent."""
    pairs = scored = materialize(pairs)
    for word_col, total_col in zip(PAIR, ("starting", "ending")):
        scored = _with_word_totals(
            scored,
            materialize(pairs.groupBy(word_col).agg(F.sum("count").alias(total_col))),
        )
    lift = (
        F.col("count").cast("double")
        * grand_total(pairs)
        / (F.col("starting").cast("double") * F.col("ending"))
    )
    return scored.select(*PAIR, "count", lift.alias("lift"))


def frequent_phrases(
    lines: DataFrame,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    *,
    max_words: int = 8,
    min_count: int = 5,
) -> DataFrame:
    """Return the frequent n-grams of 2 to ``max_words`` words within a line.

    A frequent phrase occurs at least ``min_count`` times and at least once per 100,000 words. All its subphrases
    must also be frequent, so candidates are pruned Apriori-style over three scans: bigrams, then trigrams made of
    frequent bigrams, then all longer phrases made of frequent trigrams. The last two scans shuffle little data.
    ``maximal`` marks phrases that are not contained in a longer frequent phrase.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    # Keep each line's last word as a unigram so that the counts sum to the total word count.
    prefixes = (
        _windows(lines, tokenizer, 2).groupBy(_phrase(0, 2).alias("phrase")).count()
    )
    threshold = F.greatest(
        F.ceil(grand_total(prefixes) / PHRASE_RARITY), F.lit(min_count)
    )
    prefixes = materialize(
        prefixes.withColumn("threshold", threshold).filter(
            F.col("count") >= F.col("threshold")
        )
    )
    phrases = subphrases = prefixes.filter(F.col("phrase").contains(" ")).drop(
        "threshold"
    )
    first_prefix = prefixes.first()
    for lengths in (range(3, min(max_words, 3) + 1), range(4, max_words + 1)):
        if lengths and first_prefix is not None:
            counts = _count_extensions(lines, tokenizer, subphrases, lengths)
            subphrases = materialize(
                counts.filter(F.col("count") >= first_prefix.threshold)
            )
            phrases = phrases.unionByName(subphrases)
    return _mark_maximal(
        phrases.select(
            "phrase", F.array_size(F.split("phrase", " ")).alias("n_words"), "count"
        )
    )


def _with_word_totals(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the total count for one word of each pair. ``totals`` has two columns: that word and its summed count.

    If ``totals`` is too large to broadcast, only common words are looked up, which covers most pairs without a
    shuffle. The remaining pairs get their totals from a window sum, which is safe because rare words are not hot keys.
    """
    word_col, total_col = totals.columns
    if fits_broadcast(totals):
        return lookup_join(pairs, totals, [word_col])
    common = totals.filter(
        F.col(total_col) >= totals.agg(F.sum(total_col)).scalar() / COMMON_WORD_RARITY
    )
    joined = lookup_join(pairs, materialize(common), [word_col], "left")
    rare = joined.filter(F.isnull(total_col)).withColumn(
        total_col, F.sum("count").over(Window.partitionBy(word_col))
    )
    return joined.filter(F.isnotnull(total_col)).unionByName(rare)


def _windows(
    lines: DataFrame, tokenizer: Tokenizer, width: int, keep: Sequence[str] = ()
) -> DataFrame:
    tokenized = lines.select(*keep, tokenizer.words("value").alias("words"))
    return tokenized.select(*keep, F.inline(word_windows(F.col("words"), width)))


def _phrase(start: int, length: int) -> Column:
    return F.concat_ws(" ", *[f"w{offset}" for offset in range(start, start + length)])


def _count_extensions(
    lines: DataFrame, tokenizer: Tokenizer, ngrams: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Count phrases of the given lengths whose subphrases of ``lengths[0] - 1`` words are all in ``ngrams``.

    The n-grams are broadcast as at most ``PHRASE_RARITY`` hashes, regardless of word length. A hash
    collision only admits an extra candidate, which is still counted exactly.
    """
    ngram_length = lengths[0] - 1
    ngram_hashes = F.broadcast(
        ngrams.select(F.xxhash64("phrase").alias("part")).distinct()
    )
    windows = _windows(lines, tokenizer, lengths[-1]).filter(
        F.col(f"w{ngram_length}").isNotNull()
    )
    for start in (0, 1):
        windows = windows.join(
            ngram_hashes,
            F.xxhash64(_phrase(start, ngram_length)) == F.col("part"),
            "semi",
        )
    windows = windows.withColumn("reach", F.lit(lengths[0]))
    for length in lengths[1:]:
        suffix_hash = F.xxhash64(_phrase(length - ngram_length, ngram_length))
        can_extend = (
            (F.col("reach") == length - 1)
            & F.col(f"w{length - 1}").isNotNull()
            & F.col("part").isNotNull()
        )
        windows = windows.join(ngram_hashes, suffix_hash == F.col("part"), "left")
        windows = windows.withColumn(
            "reach", F.col("reach") + can_extend.cast("int")
        ).drop("part")
    candidates = F.array(
        *[F.when(F.col("reach") >= length, _phrase(0, length)) for length in lengths]
    )
    return (
        windows.select(F.explode(candidates).alias("phrase"))
        .dropna()
        .groupBy("phrase")
        .count()
    )


def _mark_maximal(phrases: DataFrame) -> DataFrame:
    subphrases = F.array(
        F.regexp_replace("phrase", r" [^ ]+\z", ""),
        F.regexp_replace("phrase", r"\A[^ ]+ ", ""),
    )
    non_maximal = phrases.select(
        F.explode(subphrases).alias("phrase"), F.lit(False).alias("maximal")
    ).distinct()
    return phrases.join(non_maximal, "phrase", "left").fillna({"maximal": True})
