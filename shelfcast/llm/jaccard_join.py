"""Self-join documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated into one *node*. Nodes that share a MinHash band are candidate
pairs. Their MinHash values are compared incrementally, pairs unlikely to reach the threshold are
pruned early, and the rest are verified on their shingles.

Pairs are never materialized as rows. To handle skew, ``crowds`` first splits the nodes of hot
buckets into *cores* (cliques, in which every pair is linked) and independent sets (in which no
pair is). This keeps the cost linear for large groups of near-duplicates or templated texts. These
sets and other likely neighbours form candidate groups (the ``team`` column), which are split into
blocks of bounded size. Blocks of groups that share a bucket are compared pairwise in ``tiles``,
and each tile emits only link counts and a spanning forest.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfcast.llm.batches import (
    to_list_array,
    join_lookup_table,
    join_by_text_digest,
    column,
    fetch_texts,
    group_bounds,
    join_prefiltered,
    map_chunks,
    map_groups,
    split_at_bounds,
    text_digest,
    column_type_ddl,
    unique_column_name,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.crowds import (
    is_core_group,
    needs_comparison,
    group_hot_bucket_candidates,
)
from shelfcast.llm.minhash import SimilarityConfig
from shelfcast.llm.tiles import link_tile, pack_block
from shelfcast.operators.lookup import lookup_join
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.sources.workspace import materialize, measure

# Target block size. Blocks of long texts reach the shingle limit first and hold fewer nodes.
BLOCK_NODES = 1024
BLOCK_SHINGLES = 500_000

# A bucket is hot if its node count exceeds this fraction of the block size.
CROWDED_SHARE = 1 / 8


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Link documents that meet the Jaccard threshold and add duplicate class columns.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. ``n_links`` is the number of other rows a row is linked to, including
    identical texts and duplicate rows. A class is a connected component of the link graph:
    ``class_id`` is its smallest non-null id and ``class_size`` is its row count. A text that is null
    or has no words has no links and forms a singleton class. Long texts are not truncated. Existing
    columns with these three names are overwritten, and empty input produces empty output.
    ``block_nodes`` controls task size and does not affect the result.
    """
    classes_df = _compute_duplicate_classes(
        docs, similarity, id_col, text_col, block_nodes, count_links=True
    )
    return join_by_text_digest(
        docs, column(text_col), classes_df.drop("keeper")
    ).withColumns(
        {
            "class_id": coalesce("class_id", column(id_col)),
            "class_size": coalesce("class_size", lit(1)),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` class, choosing one whose id is the ``class_id``.

    Columns are unchanged, and rows without words are always kept. Link counts are not needed here,
    so every node linked to its pivot is added to the core.
    """
    class_col = unique_column_name(docs, "verdict")
    classes_df = _compute_duplicate_classes(
        docs, similarity, id_col, text_col, block_nodes, count_links=False
    )
    lookup_df = classes_df.select(
        "key", struct("key", "keeper", "class_id").alias(class_col)
    )
    joined_df = join_by_text_digest(docs, column(text_col), lookup_df)
    class_info = col(class_col)
    canonical_df = joined_df.filter(
        (class_info["key"] == class_info["keeper"])
        & column(id_col).eqNullSafe(class_info["class_id"])
    ).dropDuplicates([class_col])
    return joined_df.filter(class_info.isNull()).union(canonical_df).drop(class_col)


def _compute_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_col: str,
    text_col: str,
    block_nodes: int,
    count_links: bool,
) -> DataFrame:
    """Return the class, link count and canonical text digest (``keeper``) of each linked text.

    ``n_links`` is only accurate when ``count_links`` is true. The classes are the same either way.
    """
    texts_df = repartition_for_parallelism(docs).select(
        text_digest(column(text_col)).alias("key"),
        column(id_col).alias("id"),
        column(text_col).alias("text"),
    )
    nodes_df = materialize(_build_nodes(texts_df, similarity))
    entries_df = materialize(_shared_bucket_entries(nodes_df))
    # Group by the smallest node id in any shared bucket, which near-duplicates usually have in common.
    groups_df = entries_df.groupBy("node").agg(F.min("least").alias("team"))
    candidate_keys_df = nodes_df.select("key", "node", "copies", "size").join(
        groups_df.hint("merge"), "node"
    )
    candidates_df = materialize(fetch_texts(texts_df, candidate_keys_df).drop("key"))

    hot_entries_df = entries_df.filter(col("n") > block_nodes * CROWDED_SHARE)
    if hot_entries_df.isEmpty():
        links_df = _link_tiles(candidates_df, entries_df, similarity, block_nodes)
    else:
        candidates_df = group_hot_bucket_candidates(
            candidates_df, hot_entries_df, similarity, count_links
        )
        core_links_df = _link_cores(candidates_df.filter(is_core_group(col("team"))))
        links_df = core_links_df.union(
            _link_tiles(candidates_df, entries_df, similarity, block_nodes)
        )
    links_df = materialize(links_df)

    roots_df = connected_components(links_df.filter("root < node"))
    link_counts_df = links_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    members_df = materialize(
        nodes_df.select("key", "node", "id", "copies")
        .join(link_counts_df.hint("merge"), "node", "left")
        .filter("copies > 1 OR partners IS NOT NULL")
        .join(roots_df.hint("merge"), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    classes_df = members_df.groupBy("root").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by("key", struct(isnull("id"), "id", "key")).alias("keeper"),
    )
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    return lookup_join(members_df, classes_df, ["root"]).select(
        "key", "class_id", "class_size", n_links.alias("n_links"), "keeper"
    )


def _build_nodes(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text that has words, with its minimum id, row count and LSH buckets."""

    def compute_buckets(keys: pa.Array, ids: pa.Array, texts: pa.Array) -> list:
        shingles, bounds = similarity.shingles(texts)
        sizes = np.diff(bounds)
        rows = np.flatnonzero(sizes)
        buckets = similarity.buckets(similarity.signatures(shingles, bounds[rows]))
        bucket_lists = to_list_array(
            buckets.ravel(), np.arange(len(rows) + 1) * similarity.bands
        )
        return [keys.take(rows), ids.take(rows), sizes[rows], bucket_lists]

    schema = f"key binary, id {column_type_ddl(texts_df, 'id')}, size long, buckets array<long>"
    return (
        map_chunks(texts_df, compute_buckets, schema)
        .groupBy("key", "size", "buckets")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _shared_bucket_entries(nodes_df: DataFrame) -> DataFrame:
    """Return each node's shared buckets, with their minimum node (``least``) and size (``n``)."""
    entries_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("least"), count("*").alias("n")
    )
    return join_prefiltered(entries_df, buckets_df.filter("n > 1"), "bucket")


def _link_cores(members_df: DataFrame) -> DataFrame:
    """For each node in a multi-node core, return the minimum node and the other nodes' row count."""
    cores_df = members_df.groupBy("team").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    link_count = (col("rows") - col("copies")).alias("partners")
    links_df = lookup_join(members_df, cores_df, ["team"]).select(
        "node", "root", link_count
    )
    return links_df.filter("partners > 0")


def _link_tiles(
    candidates_df: DataFrame,
    entries_df: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """For each linked node in each tile, return its root and linked row count within that tile."""
    blocks_df = _blocks(candidates_df, entries_df, similarity, block_nodes)
    left_key = xxhash64("team", "block")
    right_key = xxhash64("rival", "rival_block")
    tiles_df = (
        blocks_df.select("team", "block", "packed", inline("rivals"))
        .withColumn("rival_block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            least(left_key, right_key).alias("low"),
            greatest(left_key, right_key).alias("high"),
            "packed",
        )
    )

    def link_tiles(low_keys: pa.Array, high_keys: pa.Array, packed: pa.Array) -> list:
        tiles = split_at_bounds(
            packed.to_pylist(), group_bounds(low_keys.to_numpy(), high_keys.to_numpy())
        )
        return list(
            map(np.concatenate, zip(*(link_tile(tile, similarity) for tile in tiles)))
        )

    return map_groups(
        tiles_df, ["low", "high"], link_tiles, "node long, root long, partners long"
    )


def _blocks(
    candidates_df: DataFrame,
    entries_df: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Split the candidate groups into serialized (``packed``) blocks.

    ``rivals`` lists the groups to compare each block with, along with their block counts. A text
    is shuffled to exactly one block, or not at all if its group needs no comparisons.
    """
    n_blocks = ceil(greatest(count("*") / block_nodes, F.sum("size") / BLOCK_SHINGLES))
    block_counts_df = candidates_df.groupBy(col("team").alias("key")).agg(
        n_blocks.alias("n_blocks")
    )
    members_df = join_lookup_table(
        candidates_df, col("team"), block_counts_df.filter("n_blocks > 1")
    ).fillna({"n_blocks": 1})
    bucket_groups = collect_set(struct(col("team").alias("rival"), "n_blocks"))
    comparisons_df = (
        entries_df.join(
            members_df.select("node", "team", "n_blocks").hint("merge"), "node"
        )
        .groupBy("bucket")
        .agg(bucket_groups.alias("present"))
        .select(explode("present.rival").alias("team"), "present")
        .select("team", explode("present").alias("other"))
        .filter(needs_comparison(col("team"), col("other.rival")))
        .groupBy("team")
        .agg(collect_set("other").alias("rivals"))
    )
    assigned_df = lookup_join(members_df, comparisons_df, ["team"], "inner").select(
        *("team", pmod(xxhash64("node"), "n_blocks").alias("block"), "rivals"),
        *("node", "copies", "text"),
    )

    def pack_blocks(*columns: pa.Array) -> list:
        group_ids, block_ids, _, node_ids, row_counts, texts = columns
        bounds = group_bounds(group_ids.to_numpy(), block_ids.to_numpy())
        fields = (node_ids.to_numpy(), row_counts.to_numpy(), *similarity.sketch(texts))
        packed = [
            pack_block(*(field[start:end] for field in fields))
            for start, end in pairwise(bounds)
        ]
        return [*(array.take(bounds[:-1]) for array in columns[:3]), packed]

    schema = f"team long, block long, rivals {column_type_ddl(assigned_df, 'rivals')}, packed binary"
    return map_groups(assigned_df, ["team", "block"], pack_blocks, schema)
