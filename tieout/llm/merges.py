"""Vectorised byte-pair encoding (BPE) using speculative tokenisation and verification.

Words are first tokenised by greedy longest match. A token sequence is the correct BPE encoding if and only if every
adjacent pair re-encodes to itself in isolation. Each pair is therefore verified, and only words with a failing pair
fall back to step-by-step merging.

Token ids in this module follow merge order: the 256 bytes, the 256 end-of-word bytes, then one token per merge by
rank. A batch of words is stored as a flat token array with a parallel array of word ids.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd

from tieout.llm.batches import sizes_to_offsets

NUM_BASE_SYMBOLS = 512
WORD_END = 256

_NO_MERGE = np.iinfo(np.int32).max
# Vectorised merging rescans a word for every merge applied to it, so it is only efficient up to this word length.
_LONG_WORD_THRESHOLD = 200


class MergeTable:
    """A BPE encoder built from ranked merges, given as rows of ``(left token, right token)``."""

    def __init__(self, pairs: np.ndarray):
        base_symbols = np.arange(NUM_BASE_SYMBOLS)
        self._left = np.concatenate([base_symbols, pairs[:, 0]])
        self._right = np.concatenate([base_symbols, pairs[:, 1]])
        self._pairs = pd.Index(pairs[:, 0] * len(self._left) + pairs[:, 1])
        self._edges, self._token_at = self._trie()

    def encode(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of ``sizes`` symbols each, returning the tokens and the token count per word."""
        offsets = sizes_to_offsets(sizes)
        tokens, word_ids = self.speculate(symbols, offsets)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(sizes), bool)
        failed[
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True
        verified_mask = ~failed[word_ids]
        fallback_mask = np.repeat(failed & (sizes <= _LONG_WORD_THRESHOLD), sizes)
        parts = [(tokens[verified_mask], word_ids[verified_mask])]
        parts.append(
            self.merge_exactly(
                symbols[fallback_mask],
                np.repeat(np.arange(len(sizes)), sizes)[fallback_mask],
            )
        )
        for word_id in np.flatnonzero(failed & (sizes > _LONG_WORD_THRESHOLD)):
            merged = self.merge_long_word(
                symbols[offsets[word_id] : offsets[word_id + 1]]
            )
            parts.append((merged, np.full(len(merged), word_id)))
        tokens, word_ids = _sort_by_word(*zip(*parts))
        return tokens, np.bincount(word_ids, minlength=len(sizes))

    def speculate(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise by greedy longest match: walk the trie from every symbol, then chain matches from each word start."""
        longest_match = symbols.copy()
        next_idx = np.arange(1, len(symbols) + 2)
        # End-of-word symbols have no outgoing trie edges, so no traversal crosses a word boundary or this padding.
        padded = np.append(symbols, WORD_END)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            nodes = (
                self._edges.get_indexer(
                    nodes * NUM_BASE_SYMBOLS + padded[starts + depth]
                )
                + NUM_BASE_SYMBOLS
            )
            active = np.flatnonzero(nodes >= NUM_BASE_SYMBOLS)
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
            matched = np.flatnonzero(self._token_at[nodes] != _NO_MERGE)
            longest_match[starts[matched]], next_idx[starts[matched]] = (
                self._token_at[nodes[matched]],
                starts[matched] + depth,
            )

        # Use pointer doubling so that very long words need few iterations.
        is_token_start, next_idx[-1] = np.zeros(len(next_idx), bool), len(symbols)
        is_token_start[offsets] = True
        while not is_token_start[reached := next_idx[is_token_start]].all():
            is_token_start[reached], next_idx = True, next_idx[next_idx]
        token_starts = np.flatnonzero(is_token_start[:-1])
        return (
            longest_match[token_starts],
            np.searchsorted(offsets, token_starts, "right") - 1,
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        token_limit: np.ndarray | int = _NO_MERGE,
    ) -> np.ndarray:
        """Return, for each pair, whether no merge producing a token id below ``token_limit`` would cross its boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the two tokens at the
        boundary must not have a merge that takes priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._merged(left, right) < token_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= NUM_BASE_SYMBOLS)
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            # Equal-rank merges apply left to right, so one across the boundary precedes the same merge on the right.
            undo_left = left > right
            token_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge_exactly(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly apply each word's highest-priority merge at every match, left to right, until no merges remain."""
        tokens = tokens.copy()
        done_tokens = [tokens[:0]]
        done_word_ids = [word_ids[:0]]
        candidates = np.full(len(tokens), _NO_MERGE)
        stale = np.ones(len(tokens), bool)
        while len(tokens):
            is_boundary = word_ids[1:] != word_ids[:-1]
            indices = np.flatnonzero(stale[:-1] & ~is_boundary)
            candidates[stale] = _NO_MERGE
            candidates[indices] = self._merged(tokens[indices], tokens[indices + 1])
            starts = np.append(0, np.flatnonzero(is_boundary) + 1)
            best_merge = np.repeat(
                np.minimum.reduceat(candidates, starts),
                np.diff(starts, append=len(tokens)),
            )
            is_active = best_merge != _NO_MERGE
            done_tokens.append(tokens[~is_active])
            done_word_ids.append(word_ids[~is_active])

            indices = _select_non_overlapping(
                np.flatnonzero(is_active & (candidates == best_merge))
            )
            tokens[indices], is_active[indices + 1] = candidates[indices], False
            stale = np.zeros(len(tokens), bool)
            stale[indices] = stale[indices - 1] = True
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            word_ids = word_ids[active]
            candidates = candidates[active]
            stale = stale[active]
        return _sort_by_word(done_tokens, done_word_ids)

    def merge_long_word(self, symbols: np.ndarray) -> np.ndarray:
        """Encode one word like ``merge_exactly``, using a priority queue of candidate merges to avoid rescanning."""
        tokens = [*symbols.tolist(), _NO_MERGE]
        indices_by_merge = defaultdict(list)
        merge_heap = []
        # Doubly linked list. Both ends point to the trailing sentinel, which never merges.
        next_idx = list(range(1, len(tokens)))
        prev_idx = list(range(-1, len(symbols)))

        def enqueue_merge(left_idx: int, right_idx: int) -> None:
            if merged := self._by_pair.get((tokens[left_idx], tokens[right_idx])):
                if merged not in indices_by_merge:
                    heappush(merge_heap, merged)
                indices_by_merge[merged].append(left_idx)

        for left_idx, right_idx in enumerate(next_idx):
            enqueue_merge(left_idx, right_idx)
        while merge_heap:
            merged = heappop(merge_heap)
            left = int(self._left[merged])
            right = int(self._right[merged])
            for left_idx in sorted(indices_by_merge.pop(merged)):
                if (
                    tokens[left_idx] == left
                    and tokens[right_idx := next_idx[left_idx]] == right
                ):
                    tokens[left_idx], tokens[right_idx] = merged, _NO_MERGE
                    next_idx[left_idx], prev_idx[next_idx[right_idx]] = (
                        next_idx[right_idx],
                        left_idx,
                    )
                    enqueue_merge(prev_idx[left_idx], left_idx)
                    enqueue_merge(left_idx, next_idx[left_idx])
        return np.array(
            [token for token in tokens if token != _NO_MERGE], symbols.dtype
        )

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], int]:
        return dict(
            zip(
                zip(
                    self._left[NUM_BASE_SYMBOLS:].tolist(),
                    self._right[NUM_BASE_SYMBOLS:].tolist(),
                ),
                count(NUM_BASE_SYMBOLS),
            )
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self._left) + right)
        return np.where(ranks < 0, _NO_MERGE, ranks + NUM_BASE_SYMBOLS)

    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build the trie, returning its edges, keyed by node and symbol, and the token at each node.

        Edge ``i`` leads to node ``NUM_BASE_SYMBOLS + i``. Tokens that cannot be produced by merging their own bytes
        never appear in an encoding and are excluded.
        """
        left_tokens = self._left[NUM_BASE_SYMBOLS:]
        right_tokens = self._right[NUM_BASE_SYMBOLS:]
        reachable_mask = self.compatible(
            left_tokens, right_tokens, np.arange(NUM_BASE_SYMBOLS, len(self._left))
        )
        edges = {}
        nodes = list(range(NUM_BASE_SYMBOLS))
        token_symbols = [(symbol,) for symbol in range(NUM_BASE_SYMBOLS)]
        for left, right, is_reachable in zip(
            left_tokens.tolist(), right_tokens.tolist(), reachable_mask.tolist()
        ):
            token_symbols.append(token_symbols[left] + token_symbols[right])
            node = nodes[left] if is_reachable and nodes[right] is not None else None
            for symbol in token_symbols[right] if node is not None else ():
                node = edges.setdefault(
                    node * NUM_BASE_SYMBOLS + symbol, NUM_BASE_SYMBOLS + len(edges)
                )
            nodes.append(node)
        token_by_node = np.full(NUM_BASE_SYMBOLS + len(edges), _NO_MERGE)
        tokens = [token for token, node in enumerate(nodes) if node is not None]
        token_by_node[[nodes[token] for token in tokens]] = tokens
        return pd.Index(list(edges), dtype=np.int64), token_by_node


def _sort_by_word(
    tokens: Sequence[np.ndarray], word_ids: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.concatenate(tokens)
    word_ids = np.concatenate(word_ids)
    order = np.argsort(word_ids, kind="stable")
    return tokens[order], word_ids[order]


def _select_non_overlapping(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, starting with the first, because adjacent merges overlap."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]
