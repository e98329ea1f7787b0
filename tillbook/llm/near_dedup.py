"""Near-duplicate detection using HyperMinHash LSH, verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest become candidates when their
sketches match in an LSH band, which puts them in the same bucket. Candidate pairs are never
materialized: buckets with the same centre document form a neighbourhood, whose members are sent to
a task as a tile. The task prunes most pairs by estimated Jaccard similarity, verifies the rest,
and emits only the edges that merge two connected components.

A neighbourhood too large for one tile is split into blocks and processed in two passes. The first
compares each block with the next, which is enough to merge a large cluster of near duplicates into
one component. The second completes the search in buckets that still span several components, and
skips comparisons between blocks within one component, so its cost does not scale with the number
of duplicates.

Pages generated from the same template share buckets without being near duplicates. They differ in
their private shingles, which occur in no other page. When a neighbourhood has many such pages,
private shingles are counted before the second pass, so that pairs which provably cannot reach the
threshold are never generated.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import arrays, hyperminhash
from tillbook.llm.inputs import texts_by_id, exclude_documents
from tillbook.llm.tasks import map_batches, map_texts, slice_texts
from tillbook.llm.words import ShingleSets, Words
from tillbook.operators.components import connected_components
from tillbook.operators.joins import choose_join_strategy, lookup_join
from tillbook.session import get_parallelism
from tillbook.sizing import MeasuredTable
from tillbook.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)

# Overhead that one document's sketch adds to the size of a block, measured in shingles.
_SKETCH_WEIGHT = 256
# Up to this many blocks, an all-pairs comparison is cheaper than counting private shingles.
_MAX_UNFILTERED_BLOCKS = 2

Counts = TypeVar("Counts", np.ndarray, Column)


def _meets_threshold(
    intersection: Counts, union: Counts, threshold: Fraction
) -> Counts:
    return intersection * threshold.denominator >= union * threshold.numerator


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, fold_case=True)
    doc_indices, starts, ends = words.shingles(shingle_words, whole_if_short=True)
    return doc_indices, words.span_hashes(starts, ends)


def _sketch_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size (`n_shingles`), `digest` and sketch `registers` of each shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_indices, hashes = _shingle_hashes(batch["text"], shingle_words)
        rows = np.arange(len(batch) + 1)
        sorted_hashes = (
            np.sort(hashes[a:b])
            for a, b in pairwise(np.searchsorted(doc_indices, rows))
        )
        sets = [shingles[arrays.is_run_start(shingles)] for shingles in sorted_hashes]
        registers = hyperminhash.build_sketches(doc_indices, hashes, len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "registers": arrays.to_binary_array(
                    registers.ravel(), rows * hyperminhash.BUCKETS
                ),
            }
        )

    schema = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
    return map_texts(texts, sketch_batch, schema)


def _decode_registers(column: pa.Array) -> np.ndarray:
    return (
        arrays.to_byte_buffer(column)[0]
        .view(hyperminhash.REGISTER_DTYPE)
        .reshape(-1, hyperminhash.BUCKETS)
    )


def _find_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a duplicated `key`, adding the key's minimum `doc_id` as `earliest`."""
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.min("doc_id").alias("earliest"), F.count("*").alias("documents"))
        .filter(F.col("documents") > 1)
        .drop("documents")
    )
    return lookup_join(df, materialize_with_metrics(duplicate_keys, "shared"), [key])


def _find_candidate_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return one row per document and LSH `bucket`, for buckets with more than one document.

    `neighbour` is the minimum `doc_id` across all of the document's buckets.
    """
    band_width = hyperminhash.band_width(threshold)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["registers"]):
                keys = hyperminhash.band_keys(
                    _decode_registers(batch["registers"][chunk]), band_width
                )
                offsets = np.arange(0, keys.size + 1, keys.shape[1])
                buckets = pa.ListArray.from_arrays(offsets, keys.ravel())
                yield batch[chunk].drop_columns("registers").append_column(
                    "bucket", buckets
                )

    banded = map_batches(
        sketches,
        assign_buckets,
        "doc_id bigint, n_shingles bigint, bucket array<bigint>",
    )
    entries = materialize(banded, "bands").withColumn("bucket", F.explode("bucket"))
    neighbour = F.min("earliest").over(Window.partitionBy("doc_id"))
    return (
        _find_duplicates_by_key(entries, "bucket")
        .withColumn("neighbour", neighbour)
        .drop("earliest")
    )


def _count_unshared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each document as `private`, omitting documents with none.

    Hash collisions can only lower the count.
    """

    def aggregate_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_indices, hashes = _shingle_hashes(batch["text"], shingle_words)
        doc_ids = batch["doc_id"].to_numpy()[doc_indices]
        order = np.lexsort((doc_ids, hashes))
        is_group_start = arrays.is_run_start(hashes[order])
        yield pa.record_batch(
            {
                "shingle": hashes[order[is_group_start]].view(np.int64),
                "earliest": doc_ids[order[is_group_start]],
                "latest": doc_ids[order[np.roll(is_group_start, -1)]],
            }
        )

    return (
        map_texts(
            texts, aggregate_shingles, "shingle bigint, earliest bigint, latest bigint"
        )
        .groupBy("shingle")
        .agg(F.min("earliest").alias("doc_id"), F.max("latest").alias("latest"))
        .filter(F.col("doc_id") == F.col("latest"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def _link_tile(tile: pa.Table, shingle_words: int, threshold: Fraction) -> pa.Table:
    """Find near duplicates with different `side` values and return edges merging their components."""
    tile = tile.sort_by("side")
    words = Words(tile["text"].combine_chunks(), fold_case=True)
    sets = ShingleSets(words, words.shingles(shingle_words, whole_if_short=True))
    registers = _decode_registers(tile["registers"].combine_chunks())
    sizes = sets.sizes
    sides = tile["side"].to_numpy()
    initial_components = tile["component"].to_numpy()

    components = initial_components.copy()
    for i, start in enumerate(np.searchsorted(sides, sides, "right")):
        size = sizes[i]
        max_overlap = np.minimum(sets.common[i], sets.common[start:])
        may_match = _meets_threshold(
            max_overlap, size + sizes[start:] - max_overlap, threshold
        )
        candidates = start + np.flatnonzero(
            may_match & (components[start:] != components[i])
        )
        if not len(candidates):
            continue
        estimates = hyperminhash.estimate_jaccard(
            registers[i], registers[candidates], size, sizes[candidates]
        )
        candidates = candidates[
            hyperminhash.may_reach_threshold(*estimates, float(threshold))
        ]
        overlap = sets.shared(i, candidates)
        is_match = _meets_threshold(
            overlap, size + sizes[candidates] - overlap, threshold
        )
        components_to_merge = components[np.append(candidates[is_match], i)]
        components[np.isin(components, components_to_merge)] = components_to_merge.min()
    changed = components != initial_components
    return pa.table(
        {"node": initial_components[changed], "component": components[changed]}
    )


class _ComponentFinder:
    """Finds connected components of near duplicates among documents that share LSH buckets."""

    def __init__(
        self,
        candidates: DataFrame,
        shingle_words: int,
        threshold: float,
        block_shingles: int,
    ):
        self._candidates = candidates
        self._block_shingles = block_shingles
        self._criteria = shingle_words, Fraction(threshold).limit_denominator()

    def _block_count(self, condition: Column) -> Column:
        weight = F.least(
            F.col("n_shingles") + _SKETCH_WEIGHT, F.lit(self._block_shingles)
        )
        return F.ceil(
            F.sum(F.when(condition, weight).otherwise(0)) / self._block_shingles
        )

    def _links(self, members: DataFrame, tiles: Column, side: Column) -> DataFrame:
        criteria = self._criteria

        def find_edges(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, *criteria)

        return (
            members.join(self._candidates, "doc_id")
            .withColumn("tile", F.explode(tiles))
            .select(
                "centre", "tile", side.alias("side"), "component", "text", "registers"
            )
            .repartition(get_parallelism(members.sparkSession), "centre", "tile")
            .groupBy("centre", "tile")
            .applyInArrow(find_edges, "node bigint, component bigint")
        )

    def _link_next_blocks(
        self, members: DataFrame, oversized: MeasuredTable
    ) -> DataFrame:
        """Compare all pairs in small neighbourhoods, and adjacent blocks in oversized ones."""
        members = lookup_join(members, oversized, ["centre"], "left")
        num_blocks = F.col("blocks")
        block = F.pmod(F.xxhash64("doc_id"), num_blocks)
        adjacent_tiles = F.array(block, (block + 1) % num_blocks)
        tiles = F.when(num_blocks.isNull(), F.array(F.lit(0))).otherwise(adjacent_tiles)
        return self._links(
            members.withColumn("component", F.col("doc_id")), tiles, F.col("doc_id")
        )

    def _unsettled_members(
        self, entries: DataFrame, components: MeasuredTable
    ) -> DataFrame:
        """Return the members of multi-component buckets, with the largest component as `centre`.

        Members flagged `is_inner` do not need to be compared with each other.
        """
        doc_cols = ["doc_id", "n_shingles", "neighbour"]
        docs = entries.groupBy(*doc_cols).agg(F.collect_list("bucket").alias("bucket"))
        docs = lookup_join(
            docs.withColumn("node", F.col("doc_id")), components, ["node"], "left"
        )
        docs = materialize(
            docs.withColumn("component", F.coalesce("component", "node")), "placed"
        )
        entries = docs.withColumn("bucket", F.explode("bucket"))
        mixed_buckets = (
            entries.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.max(F.struct("count", "component")).alias("most"),
                F.count("*").alias("parts"),
            )
            .filter(F.col("parts") > 1)
            .select("bucket", F.col("most.component").alias("centre"))
        )
        members = lookup_join(
            entries, materialize_with_metrics(mixed_buckets, "mixed"), ["bucket"]
        )
        members = members.select("centre", *doc_cols, "component").distinct()
        is_inner = F.col("component") == F.col("centre")
        return materialize(members.withColumn("is_inner", is_inner), "members")

    def _blocks(self, members: DataFrame) -> MeasuredTable:
        """Count the `outer` and `inner` blocks of each centre that still needs comparisons."""
        counts = members.groupBy("centre").agg(
            self._block_count(~F.col("is_inner")).alias("outer"),
            self._block_count(F.col("is_inner")).alias("inner"),
        )
        num_oversized = F.count_if(F.col("outer") > _MAX_UNFILTERED_BLOCKS)
        return materialize_with_metrics(
            counts.filter(F.col("outer") > 0), "blocks", busy=num_oversized
        )

    def _sieve(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot be a near duplicate of any other, and add `is_fringe`.

        A set of n shingles, p of them private, has a similarity of at most (n - p) / (n + q) to
        a set with q private shingles. Members below the threshold even for q = 0 are dropped.
        Those below it for q = p are flagged `is_fringe`; no two of them can be near duplicates.
        """
        shingle_words, threshold = self._criteria
        size = F.col("n_shingles")
        private = F.zeroifnull("private")
        texts = self._candidates.select("doc_id", "text").join(
            members, "doc_id", "left_semi"
        )
        filtered = (
            members.join(
                _count_unshared_shingles(texts, shingle_words), "doc_id", "left"
            )
            .filter(_meets_threshold(size - private, size, threshold))
            .withColumn(
                "is_fringe",
                ~_meets_threshold(size - private, size + private, threshold),
            )
        )
        return materialize(filtered, "sieved")

    def _link_remaining(
        self, entries: DataFrame, components: MeasuredTable
    ) -> DataFrame:
        """Run the second pass, pruning members first if any centre has too many outer blocks."""
        members = self._unsettled_members(entries, components)
        block_counts = self._blocks(members)
        if not block_counts.figures["busy"]:
            return self._link_outer(members, block_counts)

        filtered = self._sieve(members)
        # If fringe members outnumber the centre's component, treat them as the inner members. The
        # many buckets of one template are then regrouped under their minimum neighbour id.
        is_template = F.count_if("is_fringe") > F.count_if("is_inner")
        new_centres = filtered.groupBy("centre").agg(
            F.when(is_template, F.min("neighbour")).alias("to")
        )
        filtered = lookup_join(
            filtered, materialize_with_metrics(new_centres, "moves"), ["centre"]
        )
        regrouped = filtered.withColumns(
            {"centre": F.col("to"), "is_inner": F.col("is_fringe")}
        )
        regrouped = (
            regrouped.filter(F.col("to").isNotNull()).select(members.columns).distinct()
        )
        unchanged = filtered.filter(F.col("to").isNull()).select(members.columns)
        subsets = [materialize(df, "members") for df in (regrouped, unchanged)]
        fringe_edges, component_edges = (
            self._link_outer(df, self._blocks(df)) for df in subsets
        )
        return fringe_edges.unionByName(component_edges)

    def _link_outer(self, members: DataFrame, block_counts: MeasuredTable) -> DataFrame:
        """Compare each outer member with every other member that has the same centre."""
        members = lookup_join(members, block_counts, ["centre"])
        is_inner = F.col("is_inner")
        outer = F.col("outer")
        inner = F.col("inner")
        id_hash = F.xxhash64("doc_id")
        block = F.when(is_inner, outer + F.pmod(id_hash, inner)).otherwise(
            F.pmod(id_hash, outer)
        )
        paired_blocks = F.sequence(
            F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
        )
        tiles = F.transform(
            paired_blocks, lambda x: F.greatest(block, x) * outer + F.least(block, x)
        )
        is_diagonal_tile = F.col("tile") == block * outer + block
        side = F.when(is_diagonal_tile, F.col("doc_id")).otherwise(block)
        return self._links(members, tiles, side)

    def components(self, entries: DataFrame) -> MeasuredTable:
        """Return the `component` of each `node` that has a near duplicate."""

        def build_components(edges: DataFrame) -> MeasuredTable:
            return materialize_with_metrics(
                connected_components(edges, "node", "component"), "linked"
            )

        centres = entries.groupBy("bucket").agg(F.min("neighbour").alias("centre"))
        centres = materialize_with_metrics(centres, "centres")
        members = lookup_join(entries, centres, ["bucket"]).select(
            "centre", "doc_id", "n_shingles"
        )
        members = materialize(members.distinct(), "members")
        block_counts = members.groupBy("centre").agg(
            self._block_count(F.lit(True)).alias("blocks")
        )
        oversized = materialize_with_metrics(
            block_counts.filter(F.col("blocks") > 2), "crowded"
        )

        components = build_components(self._link_next_blocks(members, oversized))
        if not oversized.row_count:
            return components
        buckets = lookup_join(centres.rows, oversized, ["centre"], "left_semi")
        pending = choose_join_strategy(centres)(
            entries, buckets, ["bucket"], "left_semi"
        )
        new_edges = materialize_with_metrics(
            self._link_remaining(pending, components), "links"
        )
        return (
            build_components(components.rows.unionByName(new_edges.rows))
            if new_edges.row_count
            else components
        )


def _assign_components(
    texts: DataFrame, shingle_words: int, threshold: float, block_shingles: int
) -> DataFrame:
    sketches = materialize(_sketch_documents(texts, shingle_words), "sketches")
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    duplicates = _find_duplicates_by_key(
        non_empty.select("doc_id", "digest"), "digest"
    ).drop("digest")
    duplicates = materialize_with_metrics(
        duplicates.filter(F.col("doc_id") != F.col("earliest")), "copies"
    )
    deduplicated = lookup_join(
        non_empty.drop("digest"), duplicates, ["doc_id"], "left_anti"
    )

    entries = materialize(_find_candidate_buckets(deduplicated, threshold), "buckets")
    candidate_ids = materialize_with_metrics(
        entries.select("doc_id").distinct(), "wanted"
    )
    candidate_texts, candidate_registers = (
        lookup_join(df, candidate_ids, ["doc_id"], "left_semi")
        for df in (texts, sketches.select("doc_id", "registers"))
    )
    candidates = materialize(
        candidate_texts.join(candidate_registers, "doc_id"), "candidates"
    )
    components = _ComponentFinder(
        candidates, shingle_words, threshold, block_shingles
    ).components(entries)

    nodes = sketches.select("doc_id", "n_shingles").join(
        duplicates.rows, "doc_id", "left"
    )
    nodes = nodes.withColumn("node", F.coalesce("earliest", "doc_id"))
    component = F.coalesce("component", "node")
    return lookup_join(nodes, components, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, after lowercasing
    A to Z and splitting on ASCII whitespace. A shorter text is a single shingle. A null text or one
    without words has an empty set and matches nothing. Two documents share an edge if the Jaccard
    similarity of their sets is at least `threshold`. `component_id` is the minimum id in the
    connected component, and only that document is `kept`. Other columns are ignored; missing and
    duplicate ids are handled as described in `inputs`.

    There are no false positive edges. LSH banding misses a pair exactly at the threshold about once
    in a million, and more similar pairs far less often. A task holds about twice `block_shingles`
    shingles in memory at a time.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    return materialize_and_clean_up(
        docs.sparkSession,
        "groups",
        lambda: _assign_components(
            texts_by_id(docs), shingle_words, threshold, block_shingles
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each `near_duplicate_groups` group, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    return exclude_documents(docs, groups.filter(~F.col("kept")).select("doc_id"))
