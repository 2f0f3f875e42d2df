"""Near-duplicate grouping via connected components of the document similarity graph.

Documents with identical shingle sets are deduplicated before the search. Within each Hamming index neighbourhood,
all members are first compared with the pivot, which connects a large cluster of near duplicates in linear time.
Members outside the neighbourhood's largest component are then compared with all its members, so no link is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.near_duplicates.components import connected_components
from lexitally.llm.near_duplicates.hamming_index import HammingIndex
from lexitally.llm.near_duplicates.linking import find_verified_links
from lexitally.llm.near_duplicates.shingles import Similarity, sketch
from lexitally.operators.skew import broadcast_if_small, lookup_join
from lexitally.workspace import materialize

DEFAULT_SIMILARITY = Similarity()
DEFAULT_MISS_RATE = 1e-5


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    miss_rate: float = DEFAULT_MISS_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Every link is verified against the full shingle sets. The false negative rate is at most ``miss_rate`` for pairs
    exactly at the threshold, and much lower for more similar pairs. Texts that are null or have no words never match.
    Rows with the same id are treated as one document with the union of their links. A row with a null id is never
    linked, has a null component and is kept. Empty input returns an empty result.
    """
    index = HammingIndex.for_similarity(similarity.min_percent, miss_rate)
    sketches = materialize(sketch(docs, similarity.shingle_words, index.n_symbols))
    distinct_sets = materialize(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    )
    grouped_sets = (
        distinct_sets.join(
            _components(docs, distinct_sets, index, similarity), "doc_id", "left"
        )
        .filter("n_copies > 1 OR component IS NOT NULL")
        .select("digest", F.coalesce("component", "doc_id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return lookup_join(sketches, materialize(grouped_sets), ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each ``find_near_duplicates`` group."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti").to(
        docs.schema
    )


def _components(
    docs: DataFrame, sets: DataFrame, index: HammingIndex, similarity: Similarity
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each shingle set that is connected to a smaller id."""
    members = materialize(
        index.neighbourhoods(sets).join(
            sets.select("doc_id", "n_shingles", "signature"), "doc_id"
        )
    )
    texts = materialize(
        docs.select("doc_id", F.col("text").cast("binary"))
        .filter("text IS NOT NULL")
        .join(broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "semi")
        .distinct()
    )

    def find_links(flagged_members: DataFrame) -> DataFrame:
        return find_verified_links(flagged_members, texts, index.radius, similarity)

    is_pivot = F.col("doc_id") == F.col("pivot")
    pivot_links = find_links(
        members.withColumns({"component": F.col("doc_id"), "is_probe": is_pivot})
    )
    pivot_components = connected_components(pivot_links).toDF("doc_id", "component")
    remaining_links = find_links(
        _mark_probes(members.filter(~is_pivot), pivot_components)
    )
    return connected_components(pivot_components.union(remaining_links)).toDF(
        "doc_id", "component"
    )


def _mark_probes(members: DataFrame, components: DataFrame) -> DataFrame:
    assigned = members.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    assigned = materialize(assigned)
    sizes = assigned.groupBy("pivot", "component").count()
    largest = sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    with_largest = lookup_join(assigned, materialize(largest), ["pivot"])
    return with_largest.withColumn("is_probe", F.col("component") != F.col("largest"))
