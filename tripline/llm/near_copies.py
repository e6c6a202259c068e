"""Near-duplicate detection with HyperMinHash LSH over sets of word shingles.

1. Sketch every text. Documents with identical shingle sets are reduced to one representative.
2. Compare sketches that share an LSH band. Those whose estimated similarity could meet the
   threshold are grouped into candidate clusters.
3. Verify matches within each candidate cluster on the full shingle sets. Each text is shuffled
   once to its cluster rather than once per candidate pair.

Both comparisons run in tiles of bounded size, regardless of LSH bucket or cluster size.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
    window_hashes,
)
from tripline.llm.columns import temp_column_name
from tripline.llm.hyperminhash import (
    band_keys,
    band_width,
    compare_sketches,
    sketch_sets,
)
from tripline.llm.sieve import split_by_bloom_filter
from tripline.llm.texts import NOT_SPACE, TextBatch, make_batched_udf
from tripline.llm.tiles import LinkTest, linked_components
from tripline.operators.joins import salted_join
from tripline.sources.scratch import materialize, scratch_scope

_BLOCK_MEMBERS = 512
_BLOCK_SHINGLES = 1 << 18
_SKETCH_SCHEMA = (
    "n_shingles bigint, low bigint, high bigint, registers binary, bands array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent` / 100. At that threshold, banding and estimation each have a false negative rate
    of at most `miss_chance`; it is far lower for more similar pairs. Shingles are compared by their
    64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 3e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"unusable settings: {self}")

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        texts = TextBatch(column, lower_ascii=True)
        words = texts.words(texts.marks(NOT_SPACE))
        # Pad each text so that one shorter than a full shingle still produces a single shingle.
        offsets = lengths_to_offsets(words.counts + self.shingle_words - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = texts.hashes(
            words.starts, words.ends
        )
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        hashes = mix64(
            window_hashes(padded, self.shingle_words)[
                concat_ranges(offsets[:-1], counts)
            ]
        )
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        text_ids = lengths_to_segment_ids(counts)
        distinct = run_start_mask(hashes, text_ids)
        return hashes[distinct], np.bincount(text_ids[distinct], minlength=len(texts))

    def sketch(self, column: pa.Array) -> dict:
        """Compute each text's shingle count, 128-bit set digest, registers and LSH band keys."""
        hashes, sizes = self.shingle_sets(column)
        text_ids = lengths_to_segment_ids(sizes)
        digest = np.zeros((2, len(sizes)), np.uint64)
        np.add.at(digest[0], text_ids, hashes)
        np.add.at(digest[1], text_ids, mix64(hashes + GOLDEN_RATIO_64))
        registers = sketch_sets(hashes, text_ids, len(sizes))
        width = band_width(self.percent / 100, self.miss_chance)
        keys = band_keys(registers, width)
        return {
            "n_shingles": sizes,
            "low": digest[0].view(np.int64),
            "high": digest[1].view(np.int64),
            "registers": pa.array([row.tobytes() for row in registers], pa.binary()),
            "bands": to_list_array(keys.ravel(), np.full(len(sizes), keys.shape[1])),
        }

    def could_link(self, sketches: pa.StructArray) -> LinkTest:
        """Build a predicate for a tile of sketches, accepting pairs that may meet the threshold."""
        sizes = sketches.field("n_shingles").to_numpy()
        threshold = self.percent / 100
        registers = np.frombuffer(
            b"".join(sketches.field("registers").to_pylist()), np.uint16
        )
        registers = registers.reshape(len(sizes), -1)

        def is_candidate(idx: int, others: np.ndarray) -> np.ndarray:
            estimate, num_occupied, num_differing = compare_sketches(
                registers[idx], sizes[idx], registers[others], sizes[others]
            )
            # Chernoff bound on the probability that a true match gets an estimate this low.
            p = np.clip(estimate, 1e-9, threshold - 1e-9)
            q = threshold - 1e-9
            kl_divergence = p * np.log(p / q) + (1 - p) * np.log((1 - p) / (1 - q))
            # Each differing bucket implies at least one shingle in the symmetric difference.
            min_diff = np.maximum(num_differing, np.abs(sizes[others] - sizes[idx]))
            allowed_diff = (
                (100 - self.percent)
                * (sizes[others] + sizes[idx])
                // (100 + self.percent)
            )
            return (num_occupied * kl_divergence <= -log(self.miss_chance)) & (
                min_diff <= allowed_diff
            )

        return is_candidate

    def does_link(self, texts: pa.Array) -> LinkTest:
        """Build a predicate for a tile of texts that checks Jaccard similarity on the full sets."""
        hashes, sizes = self.shingle_sets(texts)
        _, shingle_ids, doc_freq = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        shingle_ids, text_ids = (
            shingle_ids[is_shared],
            lengths_to_segment_ids(sizes)[is_shared],
        )
        counts = np.bincount(text_ids, minlength=len(sizes))
        offsets = lengths_to_offsets(counts)

        def meets_threshold(
            overlap: np.ndarray, idx: int, others: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[idx] + sizes[others] - overlap
            )

        def is_match(idx: int, others: np.ndarray) -> np.ndarray:
            matches = meets_threshold(
                np.minimum(counts[idx], counts[others]), idx, others
            )
            others = others[matches]
            in_query = np.zeros(len(doc_freq), bool)
            in_query[shingle_ids[offsets[idx] : offsets[idx + 1]]] = True
            hits = in_query[shingle_ids[concat_ranges(offsets[others], counts[others])]]
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(counts[others])[:-1], dtype=np.int64
            )
            matches[matches] = meets_threshold(overlap, idx, others)
            return matches

        return is_match


def _cluster_shingle_sets(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each distinct shingle set (`node`) that has a match."""
    candidate_clusters = linked_components(
        sketches.select(
            F.explode("bands").alias("grp"), "node", F.lit(1).alias("weight")
        ),
        sketches.select("node", F.struct("n_shingles", "registers").alias("payload")),
        config.could_link,
        _BLOCK_MEMBERS,
    )
    members = materialize(
        candidate_clusters.join(sketches.drop("bands", "registers"), "node")
    )
    weight = f"least(greatest(n_shingles, {_BLOCK_SHINGLES // _BLOCK_MEMBERS}), {_BLOCK_SHINGLES})"
    return linked_components(
        members.selectExpr("component AS grp", "node", f"{weight} AS weight"),
        materialize(_join_member_texts(members, texts)),
        config.does_link,
        _BLOCK_SHINGLES,
    )


def _join_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each cluster member's text as `payload`, deduplicated to one row per `node`."""
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("node"))
    texts, _ = split_by_bloom_filter(texts, members, F.col("doc_id"))
    joined = texts.join(members, ["doc_id", "version"]).selectExpr(
        "node", "text AS payload"
    )
    return joined.withColumn("place", row_number).where("place = 1").drop("place")


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, `version` (text hash), `n_shingles` and `component_id` for each row."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    )
    sketch_udf = make_batched_udf(config.sketch, _SKETCH_SCHEMA)
    with scratch_scope(docs.sparkSession) as materialize_result:
        # Materialize so that the generated node IDs stay stable.
        sketches = materialize(
            texts.select(
                "doc_id", "version", sketch_udf("text").alias("sketch")
            ).select(
                "doc_id",
                "version",
                "sketch.*",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        representatives = materialize(
            sketches.where(is_eligible)
            .groupBy("low", "high")
            .agg(F.min("node").alias("node"), F.min("doc_id").alias("first_copy"))
        )
        distinct_sketches = materialize(
            sketches.join(representatives, "node", "semi").drop("low", "high")
        )
        clustered = materialize(
            representatives.join(
                _cluster_shingle_sets(distinct_sketches, texts, config), "node", "left"
            ).selectExpr(
                "low", "high", "first_copy", "coalesce(component, node) AS component"
            )
        )
        min_doc_ids = clustered.groupBy("component").agg(
            F.min("first_copy").alias("first")
        )
        component_lookup = salted_join(
            clustered, materialize(min_doc_ids), ["component"]
        )
        doc_digests = sketches.drop("registers", "bands")
        component_id = F.when(is_eligible, F.col("first")).otherwise(F.col("doc_id"))
        return materialize_result(
            salted_join(doc_digests, component_lookup, ["low", "high"], "left").select(
                "doc_id", "version", "n_shingles", component_id.alias("component_id")
            )
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Text is tokenized on ASCII whitespace, with ASCII letters lowercased. Each text is represented
    by its distinct shingles, or by a single shingle of all its words if it is too short.
    `component_id` is the smallest `doc_id` in the connected component, and `kept` is true if that
    is the row's own ID.

    Texts are never truncated. A null or blank text has no shingles and no matches. Rows that share
    an ID are each matched on their own text. A row with a null ID has no matches and no component,
    and is kept. Other columns are ignored, and empty input gives empty output.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return (
        _assign_components(docs, config)
        .drop("version")
        .withColumn("kept", is_canonical)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, unchanged.

    Exact duplicates of a kept row (same ID and text) are all retained.
    """
    doc_id_col = temp_column_name()
    version_col = temp_column_name()
    duplicates = (
        _assign_components(docs, config)
        .where("doc_id != component_id")
        .select("doc_id", "version")
    )
    join_condition = [
        F.col("doc_id") == F.col(doc_id_col),
        F.xxhash64("text") == F.col(version_col),
    ]
    candidates, non_candidates = split_by_bloom_filter(
        docs, duplicates, F.col("doc_id").cast("long")
    )
    return non_candidates.union(
        candidates.join(
            duplicates.toDF(doc_id_col, version_col), join_condition, "anti"
        )
    )


def approx_deduplicate_ids(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the distinct `doc_id` values that share no LSH band with a smaller `doc_id`.

    Matches are not verified, so a few false positives are dropped too. Intended for approximate
    deduplication of a sample.
    """
    bands = make_batched_udf(config.sketch, _SKETCH_SCHEMA)("text").bands
    return (
        docs.select("doc_id", bands.alias("bands"))
        .selectExpr("doc_id", "size(bands) AS bands", "explode(bands) AS band")
        .groupBy("band")
        .agg(F.min("doc_id").alias("doc_id"), F.max("bands").alias("bands"))
        .groupBy("doc_id", "bands")
        .count()
        .where("count = bands")
        .select("doc_id")
    )
