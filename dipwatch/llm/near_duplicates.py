"""Near-duplicate detection: SuperMinHash LSH bands generate candidates, and exact Jaccard similarity verifies them.

The groups match those of an all-pairs comparison within each bucket, without enumerating the pairs:

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents them from then on.
2. Each document is compared with one hub, the best-connected document in its buckets. This resolves a cluster of
   near-duplicates of any size with one comparison per member.
3. Buckets that still span several components stay active, unless they hold only a document and its hub. A member is
   pruned if it shares too few shingles with other components to link, which empties buckets caused by boilerplate.
4. Remaining members outside a bucket's largest component are compared with all its members, in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.llm.batches import to_list_array, to_struct_array, text_udf
from dipwatch.llm.components import connected_components, union_find
from dipwatch.llm.corpus import pack_rows
from dipwatch.llm.superminhash import ShingleSets, band_keys, rows_per_band
from dipwatch.operators.skew import skew_aware_join, broadcast_if_small
from dipwatch.sources.scratch import materialize, scratch_scope

# Target shingle count and maximum document count for each side of a tile.
TILE_SHINGLES = 1_000_000
TILE_DOCS = 1_000

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    LSH misses a pair exactly at the threshold with probability at most ``max_miss``, and more similar pairs far less.
    """

    shingle_words: int = 5
    percent: int = 80
    max_miss: float = 1e-6


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    band_size = rows_per_band(likeness.percent / 100, likeness.max_miss)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, likeness.shingle_words)
        keys = band_keys(shingle_sets.signatures(), band_size)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.each()],
            pa.binary(),
        )
        buckets = to_list_array(keys.reshape(-1), np.full(len(keys), keys.shape[1]))
        return to_struct_array(
            n_shingles=shingle_sets.sizes, digest=digests, buckets=buckets
        )

    sketch_udf = text_udf(
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
        _SLICE_BYTES,
    )
    return docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _has_multiple_values(column: str) -> Column:
    """Return whether a group has more than one distinct value in ``column``."""
    return F.min(column) != F.max(column)


def _filter_groups(
    rows: DataFrame, key: str, having: Column, /, **aggregates: Column
) -> DataFrame:
    """Keep rows whose group satisfies ``having`` and add its aggregates, without collecting a group in one task."""
    groups = rows.groupBy(key).agg(
        having.alias("wanted"), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_aware_join(
        rows, materialize(groups.filter("wanted").drop("wanted"), "groups"), key
    )


def _lookup_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    member_ids = broadcast_if_small(
        materialize(members.select("doc_id").distinct(), "member-ids")
    )
    return texts.join(member_ids, "doc_id", "left_semi")


def _confirmed_links(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare each ``probe`` with all members of its ``bucket`` and return links that span the matches."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
        )
        shingle_sets = ShingleSets.of(
            tile["text"].combine_chunks(), likeness.shingle_words
        )
        intersection = shingle_sets.intersections(left, right)
        union = (
            shingle_sets.sizes[left, None] + shingle_sets.sizes[right] - intersection
        )
        rows, columns = np.nonzero(
            (100 * intersection >= likeness.percent * union) & (intersection > 0)
        )
        roots = ids[union_find(len(ids), left[rows], right[columns])]
        return pa.table({"doc_id": ids[ids != roots], "other": roots[ids != roots]})

    def count_blocks(weight: Column) -> Column:
        return F.ceil(F.sum(weight) / TILE_SHINGLES)

    def make_tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    is_probe = F.col("probe")
    weight = F.greatest("n_shingles", F.lit(TILE_SHINGLES // TILE_DOCS))
    having = F.bool_or(is_probe) & (F.count("*") > 1)
    candidates = _filter_groups(
        members,
        "bucket",
        having,
        rows=count_blocks(F.when(is_probe, weight)),
        columns=count_blocks(weight),
    )
    doc_row, doc_column = (
        F.pmod(F.xxhash64("doc_id"), count) for count in ("rows", "columns")
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda row: make_tile_key(row, doc_column),
    )
    other_columns = F.array_remove(
        F.sequence(F.lit(0), F.col("columns") - 1), doc_column
    )
    row_tiles = F.transform(
        other_columns, lambda column: make_tile_key(doc_row, column)
    )
    tiles = F.when(is_probe, F.concat(column_tiles, row_tiles)).otherwise(column_tiles)
    tiled = candidates.join(texts, "doc_id").select("*", F.inline(tiles))
    sides = (is_probe & (F.col("row") == doc_row)).alias("on_left"), (
        F.col("column") == doc_column
    ).alias("on_right")
    grouped = tiled.select("bucket", "row", "column", "doc_id", "text", *sides).groupBy(
        "bucket", "row", "column"
    )
    return materialize(
        grouped.applyInArrow(compare_tile, "doc_id long, other long"), "links"
    )


def _rebucket_by_hub(members: DataFrame) -> DataFrame:
    """Regroup the members of shared buckets into one bucket per hub, with the hub as the only probe."""
    rank = F.struct(
        F.sum("size").over(Window.partitionBy("doc_id")).alias("reach"),
        "doc_id",
        "n_shingles",
    )
    ranked = materialize(members.withColumn("rank", rank), "ranked-members")
    candidate_hubs = _filter_groups(ranked, "bucket", F.lit(True), hub=F.max("rank"))
    assignments = candidate_hubs.groupBy("doc_id", "n_shingles").agg(
        F.max("hub").alias("hub")
    )
    assignments = materialize(
        assignments.filter(F.col("doc_id") != F.col("hub.doc_id")), "hubs"
    )
    bucket = F.col("hub.doc_id").alias("bucket")
    hubs = assignments.select(
        bucket, "hub.doc_id", "hub.n_shingles", F.lit(True).alias("probe")
    ).distinct()
    return hubs.unionByName(
        assignments.select(bucket, "doc_id", "n_shingles", F.lit(False).alias("probe"))
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        broadcast_if_small(components.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    is_linked = F.col("component").isNotNull()
    return joined.withColumns(
        {"is_linked": is_linked, "component": F.coalesce("component", "doc_id")}
    )


def _filter_active_buckets(members: DataFrame, hub_members: DataFrame) -> DataFrame:
    """Return members of buckets that could still link two components, with each bucket's ``smallest`` set size."""
    bucket_stats = members.groupBy("bucket").agg(
        _has_multiple_values("component").alias("is_mixed"),
        F.min("n_shingles").alias("smallest"),
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        (F.count("*") == 2).alias("is_pair"),
    )
    compared_pairs = hub_members.filter(~F.col("probe")).select(
        F.least("bucket", "doc_id").alias("first"),
        F.greatest("bucket", "doc_id").alias("last"),
        F.lit(True).alias("is_pair"),
    )
    active_buckets = bucket_stats.filter("is_mixed").join(
        compared_pairs, compared_pairs.columns, "left_anti"
    )
    return skew_aware_join(
        members,
        materialize(active_buckets.select("bucket", "smallest"), "groups"),
        "bucket",
    )


def _count_cross_component_shingles(shingles: DataFrame) -> DataFrame:
    """Count each document's shingles that also occur in another component. For duplicate ids this is an upper bound.

    A direct lookup would self-join nearly all shingles, so single-component shingles are subtracted instead. Those
    unique to a document need no join. Only those shared within a component are joined, and only to linked documents.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        _has_multiple_values("component").alias("is_mixed"),
        _has_multiple_values("doc_id").alias("is_shared"),
        F.min("doc_id").alias("doc_id"),
    )
    shingle = F.col("shingle")
    is_linked = F.col("is_linked")
    intra_component = shingle_stats.filter(~F.col("is_mixed")).select(
        "doc_id", F.when(F.col("is_shared"), shingle).alias("shingle")
    )
    intra_component = materialize(
        intra_component.groupBy("doc_id", "shingle").count(), "own-shingles"
    )
    shared = intra_component.filter(shingle.isNotNull()).select("shingle")
    remaining = shingles.filter(~is_linked).unionByName(
        skew_aware_join(shingles.filter(is_linked), shared, "shingle", "anti")
    )
    unshared = intra_component.filter(shingle.isNull()).select(
        "doc_id", -F.col("count")
    )
    count_deltas = remaining.select("doc_id", F.lit(1).alias("count")).union(unshared)
    return count_deltas.groupBy("doc_id").agg(F.sum("count").alias("count"))


def _find_unresolved_members(
    members: DataFrame,
    hub_members: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return members that could link to another ``component`` in their bucket. Those outside the largest are probes."""

    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, likeness.shingle_words)
        return to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.sizes)

    is_mixed = _has_multiple_values("component")
    active_members = materialize(
        _filter_active_buckets(members, hub_members), "open-buckets"
    )
    active_docs = materialize(
        active_members.select("doc_id", "component", "is_linked").distinct(), "open-ids"
    )
    active_texts = texts.join(broadcast_if_small(active_docs), "doc_id")
    shingles = F.explode(text_udf(hash_shingles, "array<long>")("text")).alias(
        "shingle"
    )
    shingles = materialize(
        active_texts.select(*active_docs.columns, shingles), "shingles"
    )
    overlap_counts = materialize(
        _count_cross_component_shingles(shingles), "foreign-shingles"
    )

    # At threshold t, a set of size n needs an overlap of at least t * n, and t / (1 + t) times the sum of both sizes.
    overlap = F.col("count")
    size = F.col("n_shingles")
    percent = likeness.percent
    can_link = (100 * overlap >= percent * size) & (
        (100 + percent) * overlap >= percent * (size + F.col("smallest"))
    )
    candidates = active_members.join(
        broadcast_if_small(overlap_counts), "doc_id"
    ).filter(can_link)
    component_sizes = candidates.groupBy("bucket", "component").count()
    main_components = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("main"), is_mixed.alias("is_mixed")
    )
    unresolved = skew_aware_join(
        candidates,
        materialize(main_components.filter("is_mixed"), "main-groups"),
        "bucket",
    )
    return unresolved.select(
        "bucket",
        "doc_id",
        "n_shingles",
        (F.col("component") != F.col("main")).alias("probe"),
    )


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row with ``n_shingles``, ``component_id`` (the lowest id in its connected component) and ``kept``.

    A row is kept if its id equals its component id. Texts are never truncated, and the threshold is inclusive.
    Null texts and texts without words are never linked. A row with a null ``doc_id`` is never linked either; it is
    kept with a null component. Rows that share an id form one node, which can link through any of their texts. The
    output has one row per input row, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_scope():
        sketches = materialize(_compute_sketches(docs, likeness), "sketches")
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        has_multiple_docs = _has_multiple_values("doc_id")
        duplicates = _filter_groups(
            valid_sketches.select("digest", "doc_id"),
            "digest",
            has_multiple_docs,
            other=F.min("doc_id"),
        )
        duplicates = materialize(
            duplicates.filter(F.col("doc_id") != F.col("other")), "copies"
        )
        representatives = valid_sketches.join(
            broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
        )

        banded = representatives.select(
            "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
        members = materialize(
            _filter_groups(
                banded, "bucket", has_multiple_docs, size=F.count("*")
            ).distinct(),
            "members",
        )
        texts = _lookup_texts(members, docs).select(
            "doc_id", F.make_valid_utf8("text").alias("text")
        )
        texts = materialize(texts.distinct(), "member-texts")

        hub_members = _rebucket_by_hub(members)
        links = duplicates.drop("digest").unionByName(
            _confirmed_links(hub_members, texts, likeness)
        )
        components = connected_components(links)
        unresolved = _find_unresolved_members(
            _with_component(members, components), hub_members, texts, likeness
        )
        unresolved = materialize(unresolved, "unsettled")
        if not unresolved.isEmpty():
            extra_links = _confirmed_links(
                unresolved, _lookup_texts(unresolved, texts), likeness
            )
            components = connected_components(links.unionByName(extra_links))

        grouped = _with_component(sketches, components).withColumnRenamed(
            "component", "component_id"
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return materialize(
            grouped.select("doc_id", "n_shingles", "component_id", is_kept),
            "groups",
            outlast=True,
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group found by ``group_near_duplicates``, preserving all columns.

    If a kept id has several rows, the one whose text sorts first is retained. Only those rows are shuffled to pick it.
    """
    with scratch_scope():
        grouped = group_near_duplicates(docs, likeness).filter(
            F.col("doc_id").isNotNull()
        )
        affected_ids = (
            grouped.groupBy("doc_id", "kept")
            .count()
            .filter(~F.col("kept") | (F.col("count") > 1))
        )
        affected_ids = materialize(
            affected_ids.drop("count"), "dropped-ids", outlast=True
        )
    rows = pack_rows(docs).select("row.doc_id", "row")
    deduplicated = rows.join(broadcast_if_small(affected_ids), "doc_id", "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        rows_by_id = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.unionByName(
            rows_by_id.agg(
                F.min_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
            )
        )
    return deduplicated.select("row.*")
