"""Exact deduplication using salted aggregation to handle skew.

Texts are duplicates if they are identical after lowercasing A-Z; null counts as empty. Aggregation has three steps:

1. Map-side partial aggregation emits each text once per task, however often it occurs there.
2. A shuffle merges the groups by digest and salt. Only hot digests have multiple salts; all other
   groups are final at this point, so the corpus is shuffled once.
3. The per-salt results for each hot digest are merged.

Every step groups by the full content as well as the digest, so a hash collision cannot merge different texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import ascii_lower, or_empty
from lexitally.operators.skew import SALT, broadcast_if_small, find_hot_keys, with_salt
from lexitally.workspace import materialize


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256`` for each row.

    Each duplicate group keeps the row with the largest id, with null ids ranked lowest. Exactly one row per
    group is kept, even when entire rows are duplicated. Empty input returns an empty result.
    """
    return _mark_duplicates(docs).drop("text_hash")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning a single copy of each row that ``find_exact_duplicates`` marks as kept."""
    grouped = (
        _mark_duplicates(docs).filter("group_size > 1").groupBy("doc_id", "text_hash")
    )
    drop_keys = materialize(
        grouped.agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept")).filter(
            "n_kept < n"
        )
    )
    join_condition = F.expr(
        "docs.doc_id <=> losers.doc_id AND xxhash64(docs.text) = losers.text_hash"
    )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        return docs.alias("docs").join(
            broadcast_if_small(keys).alias("losers"), join_condition, how
        )

    retained_copies = join_docs(drop_keys.filter("n_kept > 0"), "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return join_docs(drop_keys, "anti").union(retained_copies)


def content_digest(content: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def _mark_duplicates(docs: DataFrame) -> DataFrame:
    """Return the ``find_exact_duplicates`` columns plus ``text_hash``, which distinguishes rows that share an id."""
    member = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    normalized = docs.select(
        member.alias("member"), ascii_lower(or_empty("text")).alias("content")
    )
    normalized = normalized.withColumn("digest", content_digest(F.col("content")))
    groups = materialize(
        with_salt(normalized, ["digest"], find_hot_keys(normalized, ["digest"]))
        .groupBy("digest", SALT, "content")
        .agg(
            F.collect_list("member").alias("members"),
            F.max("member.doc_id").alias("keep_id"),
        )
        .withColumns(
            {
                "content": F.when(F.col(SALT) > 0, F.col("content")),
                "group": F.monotonically_increasing_id(),
            }
        )
    )
    unsalted_groups = groups.filter(F.col(SALT) == 0).select(
        "digest",
        "members",
        "keep_id",
        F.size("members").cast("long").alias("group_size"),
        F.lit(True).alias("won"),
    )
    salted_groups = groups.filter(F.col(SALT) > 0)
    merged_groups = salted_groups.groupBy("digest", "content").agg(
        F.max(F.struct("keep_id", "group")).alias("winner"),
        F.sum(F.size("members")).alias("group_size"),
        F.collect_list("group").alias("groups"),
    )
    resolved_groups = (
        merged_groups.select("winner", "group_size", F.explode("groups").alias("group"))
        .join(salted_groups.select("group", "digest", "members"), "group")
        .select(
            "digest",
            "members",
            "winner.keep_id",
            "group_size",
            F.expr("group = winner.group").alias("won"),
        )
    )
    members = unsalted_groups.unionByName(resolved_groups).select(
        "*", F.posexplode(F.sort_array("members", asc=False)).alias("place", "member")
    )
    is_kept = (F.col("won") & (F.col("place") == 0)).alias("kept")
    digest = F.col("digest").alias("text_sha256")
    return members.select(
        "member.doc_id", "keep_id", "group_size", is_kept, digest, "member.text_hash"
    )
