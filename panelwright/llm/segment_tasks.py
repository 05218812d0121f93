"""Executor-side steps of the Jaccard join, each processing a bounded block of texts or segments."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from panelwright.llm.parcels import pack, unpack_buckets
from panelwright.llm.segments import SegmentationScheme, hashed_shingles, shingles
from panelwright.llm.texts import run_start_mask, iter_chunks

SCAN_BLOCK_BYTES = 4 << 20

# Texts are identified by content hash until the candidate texts have been assigned node IDs.
SEGMENT = np.dtype(
    [
        ("key", "i8"),
        ("text_hash", "i8"),
        ("segments", "i4"),
        ("must_agree", "i4"),
        ("is_shared", "?"),
    ]
)
SHARED = "key long, text_hash long, segments int, must_agree int"
ENTRIES = (
    "node long, component long, block long, band int, spare_steps int, is_home boolean, "
    "segment int, list long, is_whole boolean"
)
LINKS = "left long, right long"
SCORED_LINKS = f"{LINKS}, jaccard double"


@dataclass(frozen=True)
class SegmentTasks:
    shingle_words: int
    universe: SegmentationScheme

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")

    def pack_segments(
        self, batches: Iterator[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack the segments of all texts into shuffle buckets by segment key.

        Within a block, only the first record for each key goes to that key's bucket. The rest are already marked
        as shared and are distributed by text hash, so hot keys do not cause skew.

        Keys are truncated to a bucket ID plus 32 bits. Any resulting collisions only add candidates to verify.
        """
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"], SCAN_BLOCK_BYTES):
                records = self._segments(
                    dict(zip(batch["text_hash"][rows].to_pylist(), texts))
                )
                records["key"] %= buckets << 32
                records = _mark_shared(records)
                partition_keys = np.where(
                    run_start_mask(records["key"]),
                    records["key"] >> 32,
                    records["text_hash"],
                )
                yield pack(partition_keys.view(np.uint64), buckets, records)

    @staticmethod
    def shared_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield segments whose key occurs in multiple texts, carrying one record per key across a bucket's chunks."""
        pending = np.zeros(0, SEGMENT)
        for chunk, _, is_last_chunk in unpack_buckets(batches, SEGMENT):
            records = _mark_shared(np.concatenate([pending, chunk]))
            is_pending = run_start_mask(records["key"]) & (not is_last_chunk)
            pending = records[is_pending]
            yield pa.record_batch(
                {
                    name: records[name][records["is_shared"] & ~is_pending]
                    for name in SEGMENT.names[:-1]
                }
            )

    def _segments(self, texts: dict[int, bytes]) -> np.ndarray:
        chunks = iter_chunks(pa.array(texts.values(), pa.large_binary()))
        shingle_sets = (
            hashes
            for _, chunk in chunks
            for hashes in hashed_shingles(chunk, self.shingle_words)
        )
        parts = [
            (text_hash, part)
            for text_hash, hashes in zip(texts, shingle_sets)
            for part in self.universe.segment(hashes)
        ]
        counts = np.array([len(part.keys) for _, part in parts], np.int64)
        records = np.zeros(counts.sum(), SEGMENT)
        if parts:
            records["key"] = np.concatenate([part.keys for _, part in parts]).view(
                np.int64
            )
            records["text_hash"] = np.repeat(
                [text_hash for text_hash, _ in parts], counts
            )
            records["segments"] = np.repeat(counts, counts)
            records["must_agree"] = np.repeat(
                [part.must_agree for _, part in parts], counts
            )
        return records

    def verify_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                batch["left_text"].cast(pa.large_binary()),
                batch["right_text"].cast(pa.large_binary()),
            )
            shingle_sets = (
                [shingles(text.as_py(), self.shingle_words) for text in pair]
                for pair in pairs
            )
            is_similar = pa.array(
                [self.universe.are_similar(*pair) for pair in shingle_sets], pa.bool_()
            )
            yield batch.select(["left", "right"]).filter(is_similar)

    def index_entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield inverted index entries for each segment and each of its single-shingle deletions.

        A whole segment is indexed by its key and a deletion by the bitwise complement of its key. Entries that
        differ by one shingle are therefore in posting lists with complementary keys.
        """
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                shingle_sets = enumerate(
                    hashed_shingles(texts, self.shingle_words), rows.start
                )
                source_rows, parts = zip(
                    *(
                        (row, part)
                        for row, hashes in shingle_sets
                        for part in self.universe.segment(hashes)
                    )
                )
                counts = [len(part.keys) + len(part.hashes) for part in parts]
                segment_ids, posting_keys, is_whole = [], [], []
                for part in parts:
                    deletion_segment_ids, deletion_keys = part.deletions()
                    segment_ids += [np.arange(len(part.keys)), deletion_segment_ids]
                    posting_keys += [part.keys, ~deletion_keys]
                    is_whole += [
                        np.ones(len(part.keys), bool),
                        np.zeros(len(deletion_keys), bool),
                    ]
                spare_steps = [
                    2 * len(part.keys) - (part.max_distance + 1) for part in parts
                ]
                row_indices = np.repeat(source_rows, counts)
                yield pa.record_batch(
                    {
                        name: batch[name].take(row_indices)
                        for name in ("node", "component", "block")
                    }
                    | {
                        "band": np.repeat(
                            np.int32([part.band for part in parts]), counts
                        ),
                        "spare_steps": np.repeat(np.int32(spare_steps), counts),
                        "is_home": np.repeat([part.is_home for part in parts], counts),
                        "segment": np.concatenate(segment_ids).astype(np.int32),
                        "list": np.concatenate(posting_keys).view(np.int64),
                        "is_whole": np.concatenate(is_whole),
                    }
                )

    def verify_tile(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs between two blocks, using union-find to skip pairs that are already connected."""
        components = dict(zip(tile["node"].to_pylist(), tile["component"].to_pylist()))
        parent = {component: component for component in components.values()}

        def find_root(node: int) -> int:
            root = components[node]
            while parent[root] != root:
                parent[root] = parent[parent[root]]
                root = parent[root]
            return root

        score_pair, edges = self._link_scorer(tile), []
        for left, right in _candidate_pairs(tile):
            if find_root(left) != find_root(right) and score_pair(left, right):
                parent[find_root(left)] = find_root(right)
                edges.append((left, right))
        return _to_arrow_table(edges, left=pa.int64(), right=pa.int64())

    def score_tile(self, tile: pa.Table) -> pa.Table:
        """Return all matching candidate pairs between two blocks, with their Jaccard similarity."""
        score_pair = self._link_scorer(tile)
        edges = [
            (left, right, jaccard)
            for left, right in _candidate_pairs(tile)
            if (jaccard := score_pair(left, right))
        ]
        return _to_arrow_table(
            edges, left=pa.int64(), right=pa.int64(), jaccard=pa.float64()
        )

    def _link_scorer(self, tile: pa.Table) -> Callable[[int, int], float]:
        """Build a function that returns the Jaccard similarity of two nodes, or 0 if it is below the threshold.

        To count each pair once, the score is also 0 unless the left node is larger by (set size, node ID).
        """
        texts = dict(
            zip(
                tile["node"].to_pylist(),
                tile["text"].cast(pa.large_binary()).to_pylist(),
            )
        )
        shingle_ids: dict[tuple, int] = {}

        @cache
        def get_shingle_set(node: int) -> set[int]:
            node_shingles = shingles(texts[node], self.shingle_words)
            return {
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in node_shingles
            }

        def score_pair(left: int, right: int) -> float:
            left_set = get_shingle_set(left)
            right_set = get_shingle_set(right)
            if (len(left_set), left) > (
                len(right_set),
                right,
            ) and self.universe.are_similar(left_set, right_set):
                return len(left_set & right_set) / len(left_set | right_set)
            return 0.0

        return score_pair


def _candidate_pairs(tile: pa.Table) -> Iterator[tuple[int, int]]:
    """Pair each probe node in a tile with every distinct node in the posting lists that it probes."""
    nodes, posting_keys, is_probe = (
        tile[name].to_pylist() for name in ("node", "lists", "asks")
    )
    inverted_index = defaultdict(list)
    for row in np.flatnonzero(np.logical_not(is_probe)).tolist():
        for key in posting_keys[row]:
            inverted_index[key].append(nodes[row])
    for row in np.flatnonzero(is_probe).tolist():
        for candidate in set().union(
            *(inverted_index[key] for key in posting_keys[row])
        ):
            yield nodes[row], candidate


def _to_arrow_table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(types.items())))


def _mark_shared(records: np.ndarray) -> np.ndarray:
    """Sort segments by key and set ``is_shared`` on those whose key occurs in multiple texts."""
    records = records.take(np.argsort(records["key"]))
    is_run_start = run_start_mask(records["key"])
    run_ids = np.cumsum(is_run_start) - 1
    is_shared = np.zeros(len(records), bool)
    is_shared[run_ids[~is_run_start & run_start_mask(records["text_hash"])]] = True
    records["is_shared"] |= is_shared[run_ids]
    return records
