"""Near-duplicate text detection with bottom-k MinHash sketches and exact Jaccard verification.

1. Sketch every text in one pass. Texts with identical shingle sets are linked immediately and
   reduced to one representative.
2. Apply prefix filtering: index each sketch by just enough of its rarest values that two similar
   sketches share a posting list. Boilerplate common to many documents does not create a long
   posting list unless it makes up most of those documents.
3. Assign each candidate document to a home group, keyed by its longest posting list, and replicate
   it to the higher-ranked home groups of its candidate matches. Only these documents are shingled
   again and shuffled with their shingle sets.
4. Within tiles of bounded size, count sketch overlaps with an inverted index, filter pairs by the
   similarity estimated from their union sketch, and verify the rest by exact Jaccard similarity.
   Each tile returns a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    first,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gablemark.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    element_row_indices,
)
from gablemark.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from gablemark.llm.frames import column, apply_text_udf, with_struct_fields
from gablemark.llm.shingles import HashSets, count_overlaps, lists_to_sets, shingle_sets
from gablemark.llm.tiles import compare_in_tiles
from gablemark.operators.lookups import join_lookup, measure
from gablemark.sources.files import staged

_SKETCH = "n_shingles long, fingerprint binary, sketch array<long>"
_BATCH_BYTES = 2**19
# Fixed per-document load added to the shingle count. Bounds the number of documents per tile.
_DOCUMENT_LOAD = 384
# Groups with more slices than this are skewed and get a first pass to cluster close duplicates.
_CROWDED_SLICES = 8


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search settings for near-duplicate detection.

    ``miss_chance`` bounds the false negative probability for a pair exactly at ``threshold``; the
    probability falls steeply for more similar pairs. ``tile_load`` is the approximate number of
    shingles on each side of one task's comparison and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9
    tile_load: int = 2**19

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(f"threshold must lie in (0, 1], not {self.threshold}")
        if min(self.shingle_words, self.sketch_size, self.tile_load) < 1:
            raise ValueError(
                "shingle_words, sketch_size and tile_load must be at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def tolerances(self) -> np.ndarray:
        """Return the mismatches allowed in a sample of a pair's union, indexed by sample size."""
        pmf, max_mismatches = np.ones(1), [0]
        for _ in range(2 * self.sketch_size):
            pmf = np.convolve(pmf, [self.threshold, 1 - self.threshold])
            max_mismatches.append((np.cumsum(pmf[::-1]) > self.miss_chance).sum() - 1)
        return np.array(max_mismatches)

    def sketch(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        return to_struct_array(
            n_shingles=sets.sizes,
            fingerprint=sets.fingerprints(),
            sketch=sets.bottom(self.sketch_size).to_arrow(),
        )

    def shingle(self, texts: pa.Array) -> pa.Array:
        return shingle_sets(texts, self.shingle_words).to_arrow()

    def link(self, probes: pa.Table, targets: pa.Table) -> pa.Table:
        """Return a spanning forest of the similar pairs between two ``(id, shingles)`` tables."""
        left = lists_to_sets(probes["shingles"])
        right = lists_to_sets(targets["shingles"])
        left_ids = np.asarray(probes["id"])
        right_ids = np.asarray(targets["id"])
        overlaps = count_overlaps(
            left.bottom(self.sketch_size), right.bottom(self.sketch_size)
        )
        i, j = np.nonzero((overlaps > 0) & (left_ids[:, None] != right_ids))
        is_candidate = self._look_similar(left, right, i, j, overlaps[i, j])
        i, j = i[is_candidate], j[is_candidate]
        is_similar = self._are_similar(left, right, i, j)
        return to_star_edges(left_ids[i[is_similar]], right_ids[j[is_similar]])

    def _look_similar(
        self,
        left: HashSets,
        right: HashSets,
        i: np.ndarray,
        j: np.ndarray,
        overlaps: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs that may reach the threshold, based on their union sketch.

        Both sketches are complete up to the lower of their two upper bounds. The values up to that
        cutoff are therefore the smallest in the union and form a uniform sample of it.
        """
        left_sketches = left.bottom(self.sketch_size)
        right_sketches = right.bottom(self.sketch_size)
        sizes, j = np.concatenate([left_sketches.sizes, right_sketches.sizes]), j + len(
            left_sketches.sizes
        )
        values, ranks = np.unique(
            np.concatenate([left_sketches.values, right_sketches.values]),
            return_inverse=True,
        )
        offsets = lengths_to_offsets(sizes)
        stride = len(values) + 1
        is_complete = sizes == np.concatenate([left.sizes, right.sizes])
        max_ranks = np.where(is_complete, len(values), ranks[offsets[1:] - 1])
        keys = element_row_indices(sizes) * stride + ranks
        cutoff = np.minimum(max_ranks[i], max_ranks[j])
        n_within_cutoff = sum(
            np.searchsorted(keys, idx * stride + cutoff, "right") - offsets[idx]
            for idx in (i, j)
        )
        n_sampled = n_within_cutoff - overlaps
        return n_sampled - overlaps <= self.tolerances()[n_sampled]

    def _are_similar(
        self, left: HashSets, right: HashSets, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        rows, row_idx = np.unique(i, return_inverse=True)
        columns, column_idx = np.unique(j, return_inverse=True)
        overlaps = count_overlaps(left.take(rows), right.take(columns))[
            row_idx, column_idx
        ]
        numerator, denominator = self.ratio
        return denominator * overlaps >= numerator * (
            left.sizes[i] + right.sizes[j] - overlaps
        )


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Shingles are compared by their 64-bit hashes, and texts are never truncated.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept with a null ``component_id``. Rows that share an id are treated as one document with
    the union of their edges. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    sketch = apply_text_udf(texts, "text", minhash.sketch, _SKETCH, _BATCH_BYTES)
    sketches = staged(with_struct_fields(texts, sketch).drop("text"))
    valid_sketches = sketches.filter("id is not null and n_shingles > 0")
    distinct_sketches = staged(
        valid_sketches.groupBy("fingerprint", "n_shingles").agg(
            F.min("id").alias("id"),
            F.max("id").alias("last_id"),
            first("sketch").alias("sketch"),
        )
    )
    representatives = distinct_sketches.filter("id < last_id").select(
        "fingerprint", col("id").alias("other")
    )
    exact_edges = join_lookup(valid_sketches, representatives, ["fingerprint"]).select(
        "id", "other"
    )
    candidates = _build_candidate_groups(
        texts, _build_index_entries(distinct_sketches, minhash), minhash
    )
    components = connected_components(
        exact_edges.unionByName(_verify_candidates(candidates, minhash))
    )
    component_id = coalesce("component_id", "id")
    return sketches.join(components, "id", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, with all their columns.

    If several rows share a kept id, only the one whose text sorts last is retained.
    """
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    clusters = cluster_near_duplicates(texts, minhash).dropna(subset="doc_id")
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = measure(
        id_counts.filter("not kept or count > 1"), n_repeated=count_if("kept")
    )
    rows = docs.select(column(id_col).alias("doc_id"), struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids.hinted, "doc_id", "anti")
    if duplicate_ids.figures["n_repeated"]:
        repeated_id_rows = rows.join(
            duplicate_ids.derive(lambda ids: ids.filter("kept")).hinted,
            "doc_id",
            "semi",
        )
        max_row = max_by("row", struct(col("row")[text_col], col("row").cast("string")))
        deduplicated = deduplicated.unionByName(
            repeated_id_rows.groupBy("doc_id").agg(max_row.alias("row"))
        )
    return deduplicated.select("row.*")


def _min_overlap(minhash: MinHash) -> Column:
    """Return the minimum overlap between a sketch and the sketch of any similar set."""
    (numerator, denominator), k = minhash.ratio, minhash.sketch_size
    # At threshold t, a similar set lacks at most a fraction 1 - t of this one. If its sketch is
    # truncated, its extra values (at most (1 - t) / t of this set's size) may displace shared ones.
    divisor = (
        f"if(n_shingles * {denominator} <= {k * numerator}, {denominator}, {numerator})"
    )
    max_mismatches = f"least(n_shingles * {denominator - numerator} div {divisor}, {minhash.tolerances()[k]})"
    return expr(f"int(size(sketch) - {max_mismatches})")


def _build_index_entries(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(id, home, values)`` for each document that shares a posting list with another.

    Uses prefix filtering: with values ordered by document frequency, two sketches that share ``n``
    values still share one after each drops its ``n - 1`` most frequent. ``home`` is the most
    frequent remaining value, with its count.
    """
    entries = sketches.select(
        "id", _min_overlap(minhash).alias("needed"), "sketch"
    ).select("id", "needed", explode("sketch").alias("value"))
    # Staging gives the join a plain shuffle on both sides, so Spark can split skewed partitions.
    shared_value_counts = staged(entries.groupBy("value").count().filter("count > 1"))
    rarest_first = sort_array(collect_set(struct("count", "value")))
    candidates = (
        entries.join(shared_value_counts.hint("shuffle_hash"), "value")
        .groupBy("id")
        .agg(rarest_first.alias("lists"), F.min("needed").alias("needed"))
        .filter("size(lists) >= needed")
    )
    prefix = expr("slice(lists, 1, size(lists) - needed + 1)")
    home_key = array_max(prefix)
    values = prefix["value"]
    return staged(
        candidates.select("id", home_key.alias("home"), values.alias("values"))
    )


def _build_candidate_groups(
    texts: DataFrame, index_entries: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the indexed documents with their shingle sets, one row per assigned group.

    When two documents share a posting list, the one with the smaller ``home`` key is replicated to
    the other's home group. Keys are hashed into groups so that the many rare keys share tiles.
    """
    postings = index_entries.select("id", "home", explode("values").alias("value"))
    home_keys_by_value = staged(
        postings.select("value", col("home").alias("host")).distinct()
    )
    assignments = measure(
        postings.join(home_keys_by_value, "value")
        .filter("host >= home")
        .groupBy("id", col("home.value").alias("home"))
        .agg(collect_set("host.value").alias("hosts"))
    )
    shingles = apply_text_udf(
        texts, "text", minhash.shingle, "array<long>", _BATCH_BYTES
    )
    candidate_texts = texts.filter(col("text").rlike(r"[^\x20\x09-\x0D]")).join(
        assignments.hinted, "id"
    )
    candidates = candidate_texts.select(
        "id", "home", "hosts", shingles.alias("shingles")
    )
    candidates = staged(
        candidates.withColumn("load", size("shingles") + _DOCUMENT_LOAD)
    )
    # Size groups to half a tile on average, so that few are split by random variation alone.
    n_groups = math.ceil(
        2 * (candidates.agg(F.sum("load")).first()[0] or 1) / minhash.tile_load
    )

    def to_group_id(home_key: Column) -> Column:
        return pmod(home_key, lit(n_groups))

    groups = explode(array_distinct(transform("hosts", to_group_id)))
    is_home_group = (col("group") == to_group_id(col("home"))).alias("lives_there")
    return candidates.withColumn("group", groups).select(
        "group", "id", "load", "shingles", is_home_group
    )


def _verify_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges connecting each group member to the similar documents whose home group it is.

    A skewed group is first compared with a one-slice sample of its own members. Documents that end
    up in the group's largest component are already connected and need not be compared with each
    other. This keeps the cost linear for a very large group of close duplicates.
    """

    def find_edges(df: DataFrame, is_probe: Column, is_target: Column) -> DataFrame:
        role_flags = is_probe.alias("is_probe"), is_target.alias("is_target")
        tile_input = df.select("group", "id", "load", "shingles", *role_flags)
        return compare_in_tiles(
            tile_input, minhash.link, EDGE_SCHEMA, minhash.tile_load
        )

    all_rows = lit(True)
    is_home_group = col("lives_there")
    group_loads = (
        candidates.filter(is_home_group)
        .groupBy("group")
        .agg(F.sum("load").alias("group_load"))
    )
    skewed_groups = measure(
        group_loads.filter(col("group_load") > _CROWDED_SLICES * minhash.tile_load)
    )
    if not skewed_groups.n_rows:
        return find_edges(candidates, all_rows, is_home_group)

    skewed_rows = join_lookup(candidates, skewed_groups, ["group"])
    is_sampled = is_home_group & (
        pmod(xxhash64("id"), col("group_load")) < minhash.tile_load
    )
    components = connected_components(find_edges(skewed_rows, is_sampled, all_rows))
    component_sizes = (
        skewed_rows.join(components, "id").groupBy("group", "component_id").count()
    )
    largest_id = F.max(struct("count", "component_id"))["component_id"].alias("largest")
    with_components = join_lookup(
        candidates.join(components, "id", "left"),
        component_sizes.groupBy("group").agg(largest_id),
        ["group"],
        "left",
    )
    in_largest_component = coalesce(col("component_id") == col("largest"), lit(False))
    remaining_edges = find_edges(
        with_components, ~in_largest_component, is_home_group | in_largest_component
    )
    return remaining_edges.unionByName(
        components.withColumnRenamed("component_id", "other")
    )
