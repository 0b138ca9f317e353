"""Segmentation lattice over a subword vocabulary, with Viterbi and N-best search.

A forward Viterbi pass computes the best score up to every position. A backward A* search uses
those scores as an exact heuristic, so it yields complete paths in score order (Soong and Huang,
1991). Scores are fixed-point integers, so ties do not depend on the order of summation.
"""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gridtally.llm.batches import build_list_array, counts_to_offsets

# Fixed-point representation of a score of 1.0.
SCORE_SCALE = 1 << 20
INFINITE_COST = 1 << 60

# Sentinel ids for "no match" and "unknown character". They index the last two trie scores.
_NO_PIECE, _UNCOVERED = -1, -2
_UNKNOWN_CHAR_PENALTY = 10 * SCORE_SCALE
_CODE_POINT_BITS = 21
_SENTINEL_CODE_POINT = (1 << _CODE_POINT_BITS) - 1
# One vectorized step costs about as much as this many scalar steps through a single segment.
_SMALL_BATCH_SEGMENTS = 8
_NODE_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class Trie:
    """Character trie of vocabulary pieces.

    Level n holds the prefixes of length n + 1, keyed by parent node and last character.
    """

    levels: list[tuple[pd.Index, np.ndarray]]
    scores: np.ndarray
    byte_ids: np.ndarray | None
    unknown_id: int

    @classmethod
    def of(
        cls, vocab: dict[str, int], scores: np.ndarray, byte_ids, unknown_id: int
    ) -> "Trie":
        """Build a trie from a piece-to-id mapping and the log probability of each id."""
        levels, parents = [], {"": 0}
        for length in range(1, max(map(len, vocab)) + 1):
            prefixes = sorted(
                {piece[:length] for piece in vocab if len(piece) >= length}
            )
            keys = [
                parents[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
                for text in prefixes
            ]
            piece_ids = np.array(
                [vocab.get(text, _NO_PIECE) for text in prefixes], np.int32
            )
            levels.append((pd.Index(keys), piece_ids))
            parents = {text: node for node, text in enumerate(prefixes)}
        scaled = np.rint(scores * SCORE_SCALE).astype(np.int64)
        unk_score = scaled[list(vocab.values())].min() - _UNKNOWN_CHAR_PENALTY
        return cls(
            levels, np.append(scaled, [unk_score, -INFINITE_COST]), byte_ids, unknown_id
        )


class Lattice:
    """Concatenated lattices for a batch of non-empty segments, with a node before each character.

    For each segment, `best_ids` and `best_scores` describe the Viterbi path. `gaps` holds its
    score margin over the second-best path, or a value near `INFINITE_COST` if there is none.
    """

    def __init__(self, trie: Trie, segments: pa.Array):
        self._trie = trie
        self._edges = {}
        lengths = pc.utf8_length(segments).to_numpy().astype(np.int64)
        node_offsets = counts_to_offsets(lengths + 1)
        self._starts = node_offsets[:-1]
        self._ends = node_offsets[1:] - 1
        joined = " ".join([*segments.to_pylist(), ""]).encode("utf-32-le")
        self._characters = np.frombuffer(joined, "<u4").copy()
        self._characters[self._ends] = _SENTINEL_CODE_POINT
        self._pieces = self._match()
        self._forward, piece_lengths, margins = self._viterbi(lengths)

        on_path = np.zeros(len(piece_lengths), bool)
        nodes = self._ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - piece_lengths[nodes]
            nodes = nodes[piece_lengths[nodes] > 0]
        path = np.flatnonzero(on_path)
        path_offsets = np.searchsorted(path, node_offsets)
        ids, id_counts = self._ids(self._pieces[path, piece_lengths[path] - 1], path)
        self.best_ids = build_list_array(
            counts_to_offsets(id_counts)[path_offsets], ids
        )
        self.best_scores = self._forward[self._ends]
        self.gaps = np.minimum.reduceat(margins[path], path_offsets[:-1])

    def _match(self) -> np.ndarray:
        """Return the ids of the pieces ending at each node, with one column per piece length."""
        pieces = np.full(
            (len(self._characters), len(self._trie.levels)), _NO_PIECE, np.int32
        )
        nodes = np.flatnonzero(self._characters != _SENTINEL_CODE_POINT)
        states = np.zeros(len(nodes), np.int64)
        for depth, (index, ids) in enumerate(self._trie.levels):
            states = index.get_indexer(
                states << _CODE_POINT_BITS | self._characters[nodes]
            )
            matched = np.flatnonzero(states >= 0)
            nodes = nodes[matched] + 1
            states = states[matched]
            pieces[nodes, depth] = ids[states]
        pieces[pieces[:, 0] == _NO_PIECE, 0] = _UNCOVERED
        return pieces

    def _viterbi(self, lengths: np.ndarray) -> np.ndarray:
        """Run the forward Viterbi pass.

        For each node, return the best score, the length of the last piece on that path, and the
        margin over the next-best incoming piece.
        """
        forward, piece_lengths, margins = result = np.zeros(
            (3, len(self._characters)), np.int64
        )
        lookback = np.arange(1, self._pieces.shape[1] + 1)[:, None]
        nodes = self._starts
        for offset in range(1, lengths.max(initial=0) + 1):
            nodes = nodes[self._characters[nodes] != _SENTINEL_CODE_POINT] + 1
            if len(nodes) < _SMALL_BATCH_SEGMENTS and offset > len(lookback):
                for node in nodes.tolist():
                    self._finish_segment(node, result)
                break
            path_scores = forward[nodes - lookback[:offset]]
            path_scores += self._trie.scores[self._pieces[nodes, :offset].T]
            best_index = path_scores.argmax(axis=0), np.arange(len(nodes))
            forward[nodes], piece_lengths[nodes] = (
                path_scores[best_index],
                best_index[0] + 1,
            )
            path_scores[best_index] = -INFINITE_COST
            margins[nodes] = forward[nodes] - path_scores.max(axis=0)
        return result

    def _finish_segment(self, from_node: int, result: np.ndarray) -> None:
        """Finish the Viterbi pass for one long segment in a scalar loop, updating `result`."""
        depth = self._pieces.shape[1]
        end = self._ends[np.searchsorted(self._ends, from_node)] + 1
        recent_scores = deque(
            result[0, from_node - depth : from_node][::-1].tolist(), depth
        )
        for start in range(from_node, end, _NODE_BATCH_SIZE):
            nodes = slice(start, min(start + _NODE_BATCH_SIZE, end))
            node_results = []
            for piece_scores in self._trie.scores[self._pieces[nodes]].tolist():
                path_scores = [*map(add, recent_scores, piece_scores)]
                best_score = max(path_scores)
                best_index = path_scores.index(best_score)
                path_scores[best_index] = -INFINITE_COST
                node_results.append(
                    (best_score, best_index + 1, best_score - max(path_scores))
                )
                recent_scores.appendleft(best_score)
            result[:, nodes] = np.transpose(node_results)

    def _ids(
        self, pieces: np.ndarray, end_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the pieces ending at `end_nodes`, and the id count per piece."""
        id_counts = np.ones(len(pieces), np.int64)
        is_unknown = pieces == _UNCOVERED
        if self._trie.byte_ids is None:
            return (
                np.where(is_unknown, np.int32(self._trie.unknown_id), pieces),
                id_counts,
            )
        code_points = self._characters[end_nodes[is_unknown] - 1]
        id_counts[is_unknown] = 1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], code_points)
        utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids = np.repeat(pieces, id_counts)
        ids[ids == _UNCOVERED] = self._trie.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids, id_counts

    def _edges_into(self, node: int) -> list[tuple[int, int, tuple[int, ...]]]:
        """Return a node's incoming edges as (cost relative to the best edge, start node, ids)."""
        if node not in self._edges:
            forward_score = self._forward.item
            piece_score = self._trie.scores.item
            edges = self._edges[node] = []
            for length, piece in enumerate(self._pieces[node].tolist(), 1):
                if piece == _NO_PIECE:
                    continue
                ids = [piece]
                if piece == _UNCOVERED:
                    ids = self._ids(np.array(ids), np.array([node]))[0].tolist()
                cost = (
                    forward_score(node)
                    - forward_score(node - length)
                    - piece_score(piece)
                )
                edges.append((cost, node - length, tuple(ids)))
        return self._edges[node]

    def paths(self, segments: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (cost, ids per segment) for every path through the segments, best first.

        A hypothesis is a partial path from a node to the end. Its priority is its score plus the
        node's forward score, stored as a cost relative to the best path. On ties, the longest
        hypothesis is expanded first.
        """
        starts = self._starts[segments].tolist()
        ends = self._ends[segments].tolist()
        counter = count()
        heap = [(0, len(segments) - 1, ends[-1], next(counter), None)]
        while heap:
            cost, segment, node, _, suffix = heapq.heappop(heap)
            if node == starts[segment] and segment:
                segment, node = segment - 1, ends[segment - 1]
            if node > starts[segment]:
                for edge_cost, start, ids in self._edges_into(node):
                    entry = (
                        cost + edge_cost,
                        segment,
                        start,
                        next(counter),
                        (segment, ids, suffix),
                    )
                    heapq.heappush(heap, entry)
                continue
            ids_by_segment = [[] for _ in segments]
            while suffix:
                segment, ids, suffix = suffix
                ids_by_segment[segment] += ids
            yield cost, ids_by_segment
