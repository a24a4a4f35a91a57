"""Near-duplicate detection using MinHash LSH and star-shaped candidate edges.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Each band of a node's signature maps to a bucket. A bucket of n nodes yields n - 1 candidate edges,
   from its hub to the other nodes. Edges verified against the full sets form connected components.
3. Two nodes may be similar to each other but not to their hub. In buckets that still span multiple
   components, each remaining node is therefore used as the hub in turn. These comparisons run locally
   within tasks, on tiles (block pairs) of bounded size, and only emit edges that merge two components.

Bucket sizes are not capped: any two similar nodes that share a bucket end up in the same component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import annotate_text
from tillbook.llm.components import connected_components, map_to_roots
from tillbook.llm.frames import document_key, materialize_lookup, pack_rows, unpack_rows
from tillbook.llm.minhash import OnePermutationHasher, choose_lsh_bands, shingle_set
from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Approximate shingles per block; a tile holds two blocks. Each set counts as a minimum size, which also bounds rows.
BLOCK_SHINGLES = 2**18
_SHINGLE_VOLUME_SQL = "sum(greatest(n_shingles, 512))"
# Above this many blocks, pruning a candidate group is cheaper than replicating each of its sets to that many tiles.
_HOT_BUCKET_BLOCKS = 8


def _is_similar(intersection_size, total_size, threshold_pct: int):
    """Check whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold. Takes columns or arrays."""
    return 100 * intersection_size >= threshold_pct * (total_size - intersection_size)


def _shuffle_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join without broadcasting, so fingerprints and edges are never collected on a single machine."""
    return skew_join(rows, other.hint("merge"), key, "inner")


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return (bucket, hub, node) edges from each bucket's hub, its lowest node id, to its other nodes."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return _shuffle_join(
        members, bounds.filter("hub < last").drop("last"), "bucket"
    ).filter("node != hub")


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, edges: DataFrame, width: int
) -> DataFrame:
    """Return (node, shingles) for each edge endpoint, recomputed from one representative document."""
    endpoints = edges.selectExpr("explode(array(hub, node)) AS node").distinct()
    node_lookup = materialize_lookup(
        nodes.join(endpoints, "node", "left_semi").select("doc", "node")
    )
    texts = skew_join(
        docs.select(document_key().alias("doc"), "text"), node_lookup, "doc", "inner"
    )
    deduped = texts.select("node", "text").dropDuplicates(["node"])
    return annotate_text(
        deduped,
        lambda text: (shingle_set(text, width).view(np.int64),),
        "shingles array<long>",
    ).drop("text")


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the edges (a, b) whose exact Jaccard similarity meets the threshold."""
    with_hub = _shuffle_join(
        edges, shingle_sets.selectExpr("node AS hub", "shingles AS hub_shingles"), "hub"
    )
    pairs = _shuffle_join(with_hub, shingle_sets, "node")
    intersection_size = F.size(F.array_intersect("shingles", "hub_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
    return pairs.filter(
        _is_similar(intersection_size, total_size, threshold_pct)
    ).selectExpr("hub AS a", "node AS b")


def _unresolved_bucket_members(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (circle, node, component) for the non-hub nodes of buckets that still span multiple components.

    Similar nodes collide in many bands. Buckets with the same minimum component id are merged into one
    candidate group (``circle``), so their nodes are compared once rather than once per band.
    """
    members = materialise(
        map_to_roots(
            star_edges.selectExpr("bucket", "node", "node AS component"),
            "component",
            components,
        )
    )
    bounds = members.groupBy("bucket").agg(
        F.min("component").alias("circle"), F.max("component").alias("last")
    )
    unresolved = skew_join(members, bounds.filter("circle < last"), "bucket", "inner")
    return unresolved.select("circle", "node", "component").distinct()


def _prune_isolated_members(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Drop members of oversized candidate groups that cannot meet the threshold with any other member.

    Documents that share only a long passage create hot buckets and would all need pairwise comparison. A
    shingle unique to one node is in no intersection, so counting those bounds the similarity in linear time.
    """
    group_stats = members.groupBy("circle").agg(
        F.expr(f"{_SHINGLE_VOLUME_SQL} FILTER (WHERE component != circle) AS loose"),
        F.min("n_shingles").alias("smallest"),
    )
    hot_groups = group_stats.filter(
        F.col("loose") > _HOT_BUCKET_BLOCKS * block_shingles
    ).drop("loose")
    if hot_groups.isEmpty():
        return members
    hot_members = _shuffle_join(
        skew_join(members, hot_groups, "circle", "left_semi"), shingle_sets, "node"
    )
    by_shingle = hot_members.select(
        "circle", "node", F.explode("shingles").alias("shingle")
    ).groupBy("circle", "shingle")
    singletons = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    with_counts = skew_join(
        members,
        singletons.groupBy("circle", "node").agg(F.count("*").alias("own")),
        ["circle", "node"],
    )
    can_match = _is_similar(
        F.col("n_shingles") - F.col("own"),
        F.col("n_shingles") + F.col("smallest"),
        threshold_pct,
    )
    candidates = skew_join(with_counts, hot_groups, "circle").filter(
        F.coalesce(can_match, F.lit(True))
    )
    return materialise(candidates.select(*members.columns))


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each candidate group into blocks and replicate them to one tile (low, high) per block pair.

    The group's minimum component, usually most of its nodes, gets separate blocks that need no comparison
    with each other.
    """
    block_counts = members.groupBy("circle").agg(
        F.expr(
            f"ceil({_SHINGLE_VOLUME_SQL} FILTER (WHERE component != circle) / {block_shingles}) AS loose"
        ),
        F.expr(
            f"ceil(nvl({_SHINGLE_VOLUME_SQL} FILTER (WHERE component = circle), 1) / {block_shingles}) AS linked"
        ),
    )
    block_expr = "IF(component = circle, loose + pmod(xxhash64(node), linked), pmod(xxhash64(node), loose)) AS block"
    partner_expr = "explode(sequence(0L, IF(component = circle, loose, loose + linked) - 1)) AS partner"
    unresolved = skew_join(members, block_counts.filter("loose > 0"), "circle", "inner")
    replicated = unresolved.selectExpr("*", block_expr).selectExpr("*", partner_expr)
    # Skip self-pairs: nodes in the same block are already compared in every tile containing that block.
    return replicated.filter("block != partner").selectExpr(
        "circle",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "node",
        "component",
    )


def _iter_star_edges(
    components: np.ndarray, shingle_sets: pa.ListArray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield the component pairs to merge, using each shingle set in a tile as the hub in turn."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes.cumsum() - sizes
    _, shingle_ids, doc_freqs = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    # Shingles unique to one set can't be in an intersection, which prunes most pairs without comparing them.
    max_overlap = np.add.reduceat(doc_freqs[shingle_ids] > 1, offsets, dtype=np.int64)
    components = components.copy()
    is_pending = _is_similar(max_overlap, sizes + sizes.min(), threshold_pct)
    for hub in is_pending.nonzero()[0]:
        is_pending[hub] = False
        can_match = _is_similar(
            np.minimum(max_overlap, max_overlap[hub]), sizes + sizes[hub], threshold_pct
        )
        candidates = (
            is_pending & can_match & (components != components[hub])
        ).nonzero()[0]
        if not len(candidates):
            continue
        in_hub = np.zeros(len(doc_freqs), bool)
        in_hub[shingle_ids[offsets[hub] : offsets[hub] + sizes[hub]]] = True
        candidate_offsets = sizes[candidates].cumsum() - sizes[candidates]
        indices = np.arange(sizes[candidates].sum()) + np.repeat(
            offsets[candidates] - candidate_offsets, sizes[candidates]
        )
        overlap = np.add.reduceat(
            in_hub[shingle_ids[indices]], candidate_offsets, dtype=np.int64
        )
        matched = np.unique(
            components[
                candidates[
                    _is_similar(overlap, sizes[candidates] + sizes[hub], threshold_pct)
                ]
            ]
        )
        yield from ((components[hub], other) for other in matched)
        components[np.isin(components, matched)] = components[hub]


def _find_remaining_edges(
    tiles: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the component pairs (a, b) that have similar nodes in the same tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = _iter_star_edges(
            tile["component"].to_numpy(),
            tile["shingles"].combine_chunks(),
            threshold_pct,
        )
        pairs = np.array(list(edges), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    with_shingles = _shuffle_join(tiles, shingle_sets, "node").drop("node")
    return with_shingles.groupBy("circle", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _cluster_documents(
    docs: DataFrame, width: int, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Return doc, n_shingles and first (the key of its component's first document) for each row of ``docs``."""
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    hasher = OnePermutationHasher(*choose_lsh_bands(threshold_pct / 100))
    keyed = docs.select(document_key().alias("doc"), "text")
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = materialise(
        annotate_text(
            keyed, lambda text: hasher.sketch(shingle_set(text, width)), schema
        ).drop("text")
    )

    first_doc = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc"))
    distinct_sets = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    nodes = distinct_sets.agg(
        first_doc.alias("doc"), F.first("buckets").alias("buckets")
    )
    nodes = materialise(nodes.withColumn("node", F.monotonically_increasing_id()))

    star_edges = materialise(_build_star_edges(nodes))
    candidate_edges = materialise(star_edges.select("hub", "node").distinct())
    shingle_sets = materialise(_load_shingle_sets(docs, nodes, candidate_edges, width))
    components = connected_components(
        _verify_edges(candidate_edges, shingle_sets, threshold_pct)
    )

    unresolved = materialise(
        skew_join(
            _unresolved_bucket_members(star_edges, components),
            nodes.select("node", "n_shingles"),
            "node",
            "inner",
        )
    )
    tiles = _tiles(
        _prune_isolated_members(
            unresolved, shingle_sets, threshold_pct, block_shingles
        ),
        block_shingles,
    )
    merged_components = connected_components(
        _find_remaining_edges(tiles, shingle_sets, threshold_pct)
    )

    labelled = map_to_roots(
        nodes.selectExpr("digest", "doc", "node AS component"), "component", components
    )
    labelled = map_to_roots(labelled, "component", merged_components)
    with_first_doc = skew_join(
        labelled.drop("doc"),
        labelled.groupBy("component").agg(first_doc.alias("first")),
        "component",
    )
    clustered = skew_join(sketches.drop("buckets"), with_first_doc, "digest")
    return clustered.select(
        "doc", "n_shingles", F.coalesce("first", "doc").alias("first")
    )


def near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold_pct: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates in ``docs`` (doc_id, text), returning doc_id, n_shingles, component_id and kept per row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Documents match if their sets of ``width``-word
    shingles have a Jaccard similarity of at least ``threshold_pct`` percent; a shorter text is one shingle.
    ``component_id`` is the smallest doc_id in the connected component, and ``kept`` is true if it is the row's doc_id.
    Null and blank texts never match. Null ids sort last, rows with duplicate ids are each compared on their
    own text, and other columns are ignored. Empty input produces empty output.
    """
    return _cluster_documents(docs, width, threshold_pct, block_shingles).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold_pct: int = MIN_PERCENT
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged copy of the first row in each ``near_duplicates`` component."""
    clustered = _cluster_documents(docs, width, threshold_pct, BLOCK_SHINGLES)
    doc_stats = clustered.groupBy("doc").agg(
        F.expr("any(doc = first) AS is_first"), F.count("*").alias("copies")
    )
    # Most documents have no duplicates, so the lookup only includes those that need deduplication.
    duplicates = materialize_lookup(
        doc_stats.filter("NOT is_first OR copies > 1").drop("copies")
    )
    keyed = pack_rows(docs, doc=document_key())
    deduped = skew_join(keyed, duplicates, "doc", "left_anti")
    repeated_first_docs = duplicates.filter("is_first")
    if not repeated_first_docs.isEmpty():
        deduped = deduped.unionByName(
            skew_join(keyed, repeated_first_docs, "doc", "left_semi").dropDuplicates(
                ["doc"]
            )
        )
    return unpack_rows(deduped)
