"""Jaccard similarity self-join on word shingles, using MinHash LSH with Bayesian candidate pruning.

Texts whose MinHash signatures match in any band are candidates. Their signatures are compared
incrementally, and a pair is pruned once the posterior probability that it meets the threshold
falls below a tolerance (Satuluri and Parthasarathy, 2012). The remaining pairs are verified against
their exact shingle sets.

Candidate pairs are never materialized as rows. Buckets with the same minimum node id form one
group, so a text is shuffled to a few groups instead of once per band. Each pair is compared only in
the group of its first matching band (see :mod:`answerpace.llm.links`).
"""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.llm.arrays import (
    binary_column,
    byte_view,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    ranges,
    window_hashes,
    window_ids,
    window_starts,
)
from answerpace.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    deduplicate_by_key,
    text_bytes,
    row_struct,
)
from answerpace.llm.links import Tile, compare_in_tiles, assign_clusters
from answerpace.llm.tasks import Columns, map_slices, materialize_and_cleanup
from answerpace.llm.words import Words
from answerpace.operators.joins import skewed_join
from answerpace.sources.scratch import materialize

_NUM_HASHES = 128
_HASHES_PER_STEP = 32
_HASH_DTYPE = np.dtype("<u4")
_PERMUTATIONS = (mix64(np.arange(1, _NUM_HASHES + 1, dtype=np.uint64)) | 1).astype(
    _HASH_DTYPE
)
_BLOCK_BYTES = 2 << 20
_SHINGLE_BATCH_SIZE = 1 << 13
_PAIR_BATCH_SIZE = 1 << 12


def posterior_tail_probability(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return P(similarity >= threshold) under a uniform prior, given the MinHash match count.

    The posterior is Beta(n_matches + 1, n_compared - n_matches + 1), whose tail is a binomial sum.
    """
    n_trials = n_compared + 1
    return sum(
        math.comb(n_trials, k) * threshold**k * (1 - threshold) ** (n_trials - k)
        for k in range(n_matches + 1)
    )


@dataclass(frozen=True)
class SimilarityCriteria:
    """Criteria for linking two texts: a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with ASCII letters lowercased. A text of fewer than
    ``shingle_words`` words is a single shingle. There are no false positives. The false negative
    rate is on the order of ``tolerance`` at the threshold and drops quickly above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"settings out of range: {self}")
        if not self.band_width:
            raise ValueError(
                f"{_NUM_HASHES} hashes are too few for {self}; raise the tolerance"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest band width with a false negative rate within ``tolerance``, or 0 if none."""
        for width in (16, 8, 4, 2):
            if (1 - self.threshold**width) ** (_NUM_HASHES // width) <= self.tolerance:
                return width
        return 0

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum match count a pair needs after each comparison step to avoid being pruned."""
        return [
            sum(
                posterior_tail_probability(self.threshold, m, n) < self.tolerance
                for m in range(n)
            )
            for n in accumulate([_HASHES_PER_STEP] * (_NUM_HASHES // _HASHES_PER_STEP))
        ]

    def shingles(self, words: Words, word_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return ``word_ids`` with short texts zero-padded, and each shingle's row and start offset."""
        counts = np.diff(words.offsets)
        offsets = lengths_to_offsets(
            np.where(counts, np.maximum(counts, self.shingle_words), 0)
        )
        padded = np.zeros(offsets[-1], word_ids.dtype)
        padded[ranges(offsets[:-1], counts)] = word_ids
        return padded, *window_starts(offsets, self.shingle_words)

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        """Compute each text's digest (null if it has no words), byte size and MinHash signature."""
        words = Words.of(docs["text"], lower_case=True)
        word_hashes = words.hashes()
        word_offsets = words.offsets.tolist()
        digests = [
            (
                hashlib.sha256(word_hashes[start:end]).digest()[:16]
                if end > start
                else None
            )
            for start, end in zip(word_offsets, word_offsets[1:])
        ]
        padded, rows, starts = self.shingles(words, word_hashes)
        shingles = mix64(window_hashes(padded, self.shingle_words)[starts]).astype(
            _HASH_DTYPE
        )
        row_starts = np.flatnonzero(run_start_mask(rows))
        signatures = np.zeros((len(docs), _NUM_HASHES), "<u4")
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, row_starts)
            for multiplier in _PERMUTATIONS
        ]
        signatures[rows[row_starts]] = np.transpose(min_hashes)
        offsets = np.arange(len(docs) + 1) * signatures.strides[0]
        packed = binary_column(signatures.ravel().view(np.uint8), offsets)
        return [docs["doc"], digests, np.diff(words.byte_offsets), packed]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose probability of meeting the threshold never falls below tolerance."""
        n_matches = np.zeros(len(left), np.uint8)
        signature_chunks = np.split(signatures, len(self.least_matches), axis=1)
        for chunk, min_matches in zip(signature_chunks, self.least_matches):
            for batch in _batch_slices(len(left), _PAIR_BATCH_SIZE):
                n_matches[batch] += (chunk[left[batch]] == chunk[right[batch]]).sum(
                    1, np.uint8
                )
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        return left, right

    def verify(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the text pairs whose exact Jaccard similarity meets the threshold."""
        words = Words.of(texts, lower_case=True)
        padded, rows, starts = self.shingles(words, words.ids())
        shingle_ids = window_ids(padded, starts, self.shingle_words).astype(np.int64)
        postings = np.sort(shingle_ids * len(texts) + rows)
        shingle_ids, rows = np.divmod(postings[run_start_mask(postings)], len(texts))
        set_sizes = np.bincount(rows)

        # Build a bit matrix with one column per shingle that occurs in at least two texts.
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        rows = rows[is_shared]
        columns = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
        overlap = np.zeros(len(left), np.int64)
        for chunk in _batch_slices(columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
            posting_slice = slice(*np.searchsorted(columns, [chunk.start, chunk.stop]))
            has_shingle = np.zeros(
                (len(texts), math.ceil((chunk.stop - chunk.start) / 64) * 64), bool
            )
            has_shingle[rows[posting_slice], columns[posting_slice] - chunk.start] = (
                True
            )
            bitsets = np.packbits(has_shingle, axis=1).view(np.uint64)
            for batch in _batch_slices(len(left), _PAIR_BATCH_SIZE):
                intersection = bitsets[left[batch]] & bitsets[right[batch]]
                overlap[batch] += np.bitwise_count(intersection).sum(1, np.int64)
        return (
            overlap / (set_sizes[left] + set_sizes[right] - overlap) >= self.threshold
        )

    def find_links(self, tile: Tile) -> None:
        """Link the tile's candidate pairs that pass pruning and verification."""
        signatures = (
            byte_view(tile.rows["signature"])[0]
            .view(_HASH_DTYPE)
            .reshape(-1, _NUM_HASHES)
        )
        left, right = self.prune(signatures, *self._candidates(tile, signatures))
        if len(left):
            row_mask = np.zeros(len(signatures), bool)
            row_mask[left] = row_mask[right] = True
            filtered_index = np.cumsum(row_mask) - 1
            is_match = self.verify(
                tile.rows["text"].filter(row_mask),
                filtered_index[left],
                filtered_index[right],
            )
            tile.link(left[is_match], right[is_match])

    def _candidates(
        self, tile: Tile, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose first matching band belongs to this tile's group."""
        starts = np.arange(0, signatures.size, self.band_width)
        bands = window_ids(signatures.ravel(), starts, self.band_width).reshape(
            len(signatures), -1
        )
        band_matches = bands[tile.left, None] == bands[None, tile.right]
        in_group = (
            tile.rows["bands"].to_numpy()[tile.left, None]
            >> band_matches.argmax(axis=2)
            & 1
        )
        return tile.pairs(tile.left, band_matches.any(axis=2) & in_group)


def _batch_slices(total: int, size: int) -> list[slice]:
    return [slice(start, min(start + size, total)) for start in range(0, total, size)]


def _assign_lsh_buckets(
    nodes: DataFrame, band_width: int, block_size: int
) -> DataFrame:
    """Assign nodes to bucket groups. ``bands`` is a bitmask of the bands that map to the group."""
    band_bytes = band_width * _HASH_DTYPE.itemsize
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(_NUM_HASHES // band_width)
    ]
    node_buckets = nodes.select(
        "node", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("group"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    memberships = (
        skewed_join(node_buckets, shared_buckets, "bucket")
        .groupBy("group", "node")
        .agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"))
    )
    load = F.least(
        F.greatest(F.col("n_bytes") / _BLOCK_BYTES, F.lit(1 / block_size)), F.lit(1)
    )
    return memberships.join(
        nodes.select("node", load.alias("load")), "node"
    ).withColumn("at_home", F.lit(True))


def _cluster_documents(
    docs: DataFrame, criteria: SimilarityCriteria, block_size: int
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc, first_of_class, n_links)`` for each row."""
    texts = docs.select(doc_key(), text_bytes())
    schema = f"{DOC_KEY_SCHEMA}, digest binary, n_bytes bigint, signature binary"
    sketches = materialize(map_slices(texts, criteria.sketch, schema))
    deduplicated = (
        sketches.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc", "n_bytes", "signature")).alias("least"), F.count("*")
        )
        .select("digest", "least.*", "count(1)", F.monotonically_increasing_id())
    )
    nodes = materialize(
        deduplicated.toDF("digest", "first", "n_bytes", "signature", "copies", "node")
    )

    memberships = materialize(
        _assign_lsh_buckets(nodes, criteria.band_width, block_size)
    )
    candidates = nodes.join(memberships, "node", "left_semi").withColumnRenamed(
        "first", "doc"
    )
    payloads = skewed_join(texts, candidates, "doc").select(
        "node", "copies", "signature", "text"
    )
    tile_results = compare_in_tiles(
        memberships, payloads.dropDuplicates(["node"]), criteria.find_links
    )

    clusters = assign_clusters(nodes, tile_results).select(
        "digest", "first_of_class", "n_links"
    )
    return skewed_join(
        sketches.select("doc", "digest"), clusters, "digest", "left"
    ).select(
        "doc",
        F.coalesce("first_of_class", "doc").alias("first_of_class"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def find_near_duplicates(
    docs: DataFrame,
    criteria: SimilarityCriteria = SimilarityCriteria(),
    block_size: int = 512,
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links, kept)`` for each row.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts
    and duplicate rows. ``class_id`` is the minimum id in the connected component, with nulls first.
    Rows with that id are marked ``kept``; if their texts differ, only those with one of the texts
    are. Null, empty and blank texts are never linked. Texts are compared in blocks of about
    ``block_size`` per side, which does not affect the result.
    """
    clusters = materialize_and_cleanup(
        docs.sparkSession, lambda: _cluster_documents(docs, criteria, block_size)
    )
    return clusters.select(
        "doc.doc_id",
        F.col("first_of_class.doc_id").alias("class_id"),
        "n_links",
        (F.col("doc") == F.col("first_of_class")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    criteria: SimilarityCriteria = SimilarityCriteria(),
    block_size: int = 512,
) -> DataFrame:
    """Return exactly one ``kept`` row, unchanged, per :func:`find_near_duplicates` cluster."""
    clusters = materialize_and_cleanup(
        docs.sparkSession, lambda: _cluster_documents(docs, criteria, block_size)
    )
    representatives = clusters.select(F.col("first_of_class").alias("doc")).distinct()
    unique_docs = deduplicate_by_key(docs.select(doc_key(), row_struct()), "doc")
    return unique_docs.join(representatives, "doc").select("row.*")
