"""Jaccard similarity self-join on word shingles using the Chosen Path method (Christiani, Pagh and Sivertsen, 2018).

Identical shingle sets are deduplicated first. Each run starts with all sets in one bucket and recursively splits
buckets by the token at one or two sampled MinHash positions. Two sets land in the same child bucket with probability
equal to their similarity, so a similar pair keeps about one shared path while dissimilar pairs are separated. Buckets
are split until they are small or contain only near-duplicates. Enough runs execute in parallel to reach the target
recall.

Sets that share a leaf bucket are compared exactly. To compare each pair once rather than once per bucket, sets are
assigned to bounded-size blocks based on their buckets, and each task processes one pair of blocks that share a bucket.
A task returns link counts and a spanning forest. Even a very large near-duplicate cluster is therefore spread across
tasks and never materialized as pairs, although counting its links exactly still takes quadratic time.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELD,
    document_key,
    select_keyed_text,
    map_text_batches,
)
from meterlake.llm.joins import materialize_join_side
from meterlake.llm.shingles import (
    NUM_MINHASH_TOKENS,
    find_component_roots,
    compute_minhash_tokens,
    build_shingle_sets,
    build_adjacency_matrix,
)
from meterlake.operators.combine import union_all
from meterlake.operators.components import connected_components
from meterlake.sources.scratch import materialize, materialize_with_metrics

SKETCH_BITS = 32
_SKETCHES_SCHEMA = (
    f"{DOC_KEY_FIELD}, doc_id long, digest binary, size int, tokens binary, bits int"
)
_SHINGLES_SCHEMA = (
    "set long, copies long, block long, partners array<long>, shingles binary"
)
_LINKS_SCHEMA = "set long, root long, links long"
_SAMPLING_RESOLUTION = 2**20


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search settings for the Chosen Path join.

    ``recall`` is the worst-case probability of finding a similar pair: one exactly at ``threshold`` whose buckets are
    split all the way to ``max_depth``. Bucket sizes are checked every ``levels_per_pass`` splits. A bucket becomes a
    leaf when it has at most ``small_bucket`` sets, reaches ``max_depth``, or has a mean similarity of at least
    ``alike_share * threshold``. ``block_sets`` and ``block_shingles`` are approximate limits on the number of sets and
    shingles per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 24
    alike_share: float = 0.75
    levels_per_pass: int = 4
    max_depth: int = 12
    block_sets: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold lies in (0, 1] and the recall in (0, 1)")

    def runs(self) -> int:
        """Return the minimum number of runs needed to reach the target recall.

        All runs sample the same MinHash signature, so they are only conditionally independent given a pair's number
        of matching tokens. The miss probability is therefore averaged over that number's binomial distribution.
        """
        outcomes = [
            (
                math.comb(NUM_MINHASH_TOKENS, n)
                * self.threshold**n
                * (1 - self.threshold) ** (NUM_MINHASH_TOKENS - n),
                self._lost(n / NUM_MINHASH_TOKENS),
            )
            for n in range(NUM_MINHASH_TOKENS + 1)
        ]

        def meets_recall(num_runs: int) -> bool:
            return (
                sum(prob * miss_prob**num_runs for prob, miss_prob in outcomes)
                <= 1 - self.recall
            )

        num_runs = bisect_left(range(2**31), True, lo=1, key=meets_recall)
        if not meets_recall(num_runs):
            raise ValueError(
                f"{NUM_MINHASH_TOKENS} tokens cannot reach this recall at so low a threshold"
            )
        return num_runs

    def _lost(self, match_fraction: float) -> float:
        """Return the probability that one run misses a pair with the given fraction of matching MinHash tokens."""
        num_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - match_fraction * (1 - miss_prob)
            miss_prob = branch_miss_prob**num_branches * (
                1 - extra_branch_prob * (1 - branch_miss_prob)
            )
        return miss_prob


def find_near_duplicate_classes(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near-duplicates and return each input row's ``class_id``, ``n_links`` and ``is_first`` flag.

    Two rows are linked if the Jaccard similarity of their lowercased word shingles is at least the threshold. A class
    is a connected component of these links, identified by its minimum ``doc_id``; ``is_first`` marks its first row.
    Links are verified exactly, so there are no false positives.

    A text shorter than the shingle width has one shingle. Null and blank texts have no shingles or links and form
    singleton classes. Duplicate rows are linked to each other and get identical results. Null ids sort last, so a
    class id is null only if every id in the class is. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_text(docs)
    sketches = materialize(
        map_text_batches(
            texts,
            partial(_compute_sketches, width=search.shingle_words),
            _SKETCHES_SCHEMA,
        )
    )
    sets = materialize(
        sketches.filter("size > 0")
        .groupBy("digest", "size", "tokens", "bits")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(DOC_KEY, "doc_id")).alias("first"),
        )
        .withColumn("set", F.monotonically_increasing_id())
    )
    block_links = materialize(
        _compare_blocks(
            texts,
            _assign_comparison_blocks(_build_leaf_buckets(sets, search), sets, search),
            search,
        )
    )

    components = connected_components(
        block_links.selectExpr("set AS a", "root AS b")
    ).withColumnRenamed("node", "set")
    linked_sets = sets.join(components, "set").join(
        block_links.groupBy("set").agg(F.sum("links").alias("links")), "set"
    )
    linked_sets = materialize(
        linked_sets.select("digest", "first", "copies", "component", "links")
    )
    representatives = materialize_join_side(
        linked_sets.groupBy("component").agg(F.min("first").alias("first"))
    )
    classes = (
        union_all(
            [
                linked_sets.drop("first").join(representatives, "component"),
                sets.filter("copies > 1"),
            ]
        )
        .groupBy("digest")
        .agg(
            F.min("first").alias("head"),
            F.max(F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
    )

    representative = F.coalesce("head", F.struct(DOC_KEY, "doc_id"))
    return sketches.join(materialize_join_side(classes), "digest", "left").select(
        DOC_KEY,
        "doc_id",
        representative["doc_id"].alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (representative[DOC_KEY] == F.col(DOC_KEY)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the first row of each class, with all columns. Ties on id and text are broken arbitrarily."""
    linked_docs = find_near_duplicate_classes(docs, search).filter("n_links > 0")
    duplicate_keys = (
        linked_docs.groupBy(DOC_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
        .drop("count")
    )
    duplicate_keys = materialize_join_side(duplicate_keys)
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key())
    deduplicated = keyed_docs.join(
        duplicate_keys.filter("is_first"), DOC_KEY, "left_semi"
    ).dropDuplicates([DOC_KEY])
    return (
        keyed_docs.join(duplicate_keys, DOC_KEY, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        shingles, offsets = build_shingle_sets(batch["text"], width)
        tokens = compute_minhash_tokens(shingles, offsets)
        yield pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY],
                "doc_id": batch["doc_id"],
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "size": np.diff(offsets).astype(np.int32),
                "tokens": arrays.to_binary_array(
                    tokens, np.arange(len(offsets)) * NUM_MINHASH_TOKENS
                ),
                "bits": np.packbits(
                    tokens.reshape(-1, NUM_MINHASH_TOKENS)[:, :SKETCH_BITS] & 1
                ).view(np.int32),
            }
        )


def _build_leaf_buckets(sets: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return one row per leaf bucket member: the bucket ``path``, the ``set``, and the minimum set id as ``leader``."""
    root_paths = F.array(*(F.xxhash64(F.lit(run)) for run in range(search.runs())))
    frontier = sets.withColumn("paths", root_paths)
    leaves = []
    depth = 0
    while True:
        nodes = frontier.select(
            "set", "tokens", "bits", F.explode("paths").alias("path")
        )
        for _ in range(min(search.levels_per_pass, search.max_depth - depth)):
            nodes = _extend_paths(nodes, search.threshold)
            depth = depth + 1
        buckets = nodes.groupBy("path").agg(
            F.count("*").alias("count"), F.min("set").alias("leader")
        )
        is_large = (F.col("count") > search.small_bucket) & F.lit(
            depth < search.max_depth
        )
        members, metrics = materialize_with_metrics(
            nodes.drop("tokens").join(
                materialize_join_side(buckets.filter("count > 1")), "path"
            ),
            large=F.count_if(is_large),
        )
        splittable = (
            materialize_join_side(
                _find_splittable_buckets(members.filter(is_large), search)
            )
            if metrics["large"]
            else None
        )
        if splittable is None or splittable.isEmpty():
            return union_all([*leaves, members]).select("path", "set", "leader")
        leaves.append(members.join(splittable, "path", "left_anti"))
        pending_paths = (
            members.join(splittable, "path", "left_semi")
            .groupBy("set")
            .agg(F.collect_list("path").alias("paths"))
        )
        frontier = sets.join(materialize_join_side(pending_paths), "set")


def _find_splittable_buckets(members: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return the buckets dissimilar enough to split. Splitting near-duplicates would only multiply their paths.

    Two sets differ in a sketch bit with half the probability that they differ in its MinHash token, so the fraction
    of sets with each bit set gives an estimate of the mean pairwise similarity.
    """
    bit_fractions = [
        F.avg(F.getbit("bits", F.lit(position))) for position in range(SKETCH_BITS)
    ]
    similarity = (
        1
        - 4 * sum(fraction * (1 - fraction) for fraction in bit_fractions) / SKETCH_BITS
    )
    buckets = members.groupBy("path").agg(similarity.alias("similarity"))
    return buckets.filter(
        F.col("similarity") < search.alike_share * search.threshold
    ).select("path")


def _extend_paths(nodes: DataFrame, threshold: float) -> DataFrame:
    """Extend each path with the set's tokens at positions sampled by path hash, ``1 / threshold`` on average."""
    uniform_sample = (
        F.pmod(F.xxhash64("path"), F.lit(_SAMPLING_RESOLUTION)) / _SAMPLING_RESOLUTION
    )
    branch_hash = F.xxhash64("path", "branch")
    token = F.substring(
        "tokens",
        (2 * F.pmod(branch_hash, F.lit(NUM_MINHASH_TOKENS)) + 1).cast("int"),
        F.lit(2),
    )
    return (
        nodes.withColumn(
            "branch", F.explode(F.lit(list(range(math.ceil(1 / threshold)))))
        )
        .filter(F.col("branch") + uniform_sample < 1 / threshold)
        .select("set", "tokens", "bits", F.xxhash64(branch_hash, token).alias("path"))
    )


def _assign_comparison_blocks(
    members: DataFrame, sets: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Assign each set a ``block`` and the blocks to compare it with (``partners``).

    Sets are dropped if no block in their buckets passes the size filter.
    """
    set_groups = members.groupBy("set").agg(F.min("leader").alias("home"))
    set_groups = materialize(
        set_groups.join(sets.select("set", "size", "copies", f"first.{DOC_KEY}"), "set")
    )
    blocks_needed = F.greatest(
        F.count("*") / search.block_sets, F.sum("size") / search.block_shingles
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("set"), F.col("blocks")))
    block_counts = materialize_join_side(
        set_groups.groupBy("home").agg(F.ceil(blocks_needed).alias("blocks"))
    )
    assignments = set_groups.join(block_counts, "home").withColumn("block", block_id)

    bucket_blocks = materialize(
        members.join(assignments, "set")
        .groupBy("path", "block")
        .agg(
            F.sort_array(F.collect_list("set")).alias("sets"),
            F.min("size").alias("low"),
            F.max("size").alias("high"),
        )
    )
    partner_blocks = bucket_blocks.selectExpr(
        "path", "block AS partner", "low AS partner_low", "high AS partner_high"
    )
    partners = (
        bucket_blocks.join(partner_blocks, "path")
        .filter(
            _passes_size_filter("high", "partner_low", search)
            & _passes_size_filter("partner_high", "low", search)
        )
        .groupBy("block", "partner")
        .agg(F.array_distinct(F.flatten(F.collect_set("sets"))).alias("sets"))
        .select("partner", F.explode("sets").alias("set"))
        .groupBy("set")
        .agg(F.collect_list("partner").alias("partners"))
    )
    return assignments.join(partners, "set").select(
        DOC_KEY, "set", "copies", "block", "partners"
    )


def _passes_size_filter(
    size_col: str, other_size_col: str, search: ChosenPathConfig
) -> Column:
    return F.col(size_col) / F.col(other_size_col) >= search.threshold


def _compare_blocks(
    texts: DataFrame, assignments: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Return each linked set's number of linked rows (``links``) and spanning tree ``root``, per block pair."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            shingles = arrays.to_binary_array(
                *build_shingle_sets(batch["text"], search.shingle_words)
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    def compare_all_pairs(block_pair: pa.Table) -> pa.Table:
        set_ids, copies, block_ids = (
            block_pair[name].to_numpy() for name in ("set", "copies", "block")
        )
        data, offsets = arrays.flatten_bytes(block_pair["shingles"].combine_chunks())
        adjacency = build_adjacency_matrix(
            data.view(np.uint64), offsets // 8, search.threshold
        )
        if block_pair["low"][0] != block_pair["high"][0]:
            adjacency &= block_ids[:, None] != block_ids
        result = pa.table(
            {
                "set": set_ids,
                "root": set_ids[find_component_roots(adjacency)],
                "links": adjacency @ copies,
            }
        )
        return result.filter(adjacency.any(axis=1))

    candidates = (
        texts.join(materialize_join_side(assignments), DOC_KEY)
        .select("set", "copies", "block", "partners", "text")
        .distinct()
    )
    return (
        map_text_batches(candidates, compute_shingles, _SHINGLES_SCHEMA)
        .select(
            "set", "copies", "block", "shingles", F.explode("partners").alias("partner")
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(compare_all_pairs, _LINKS_SCHEMA)
    )
