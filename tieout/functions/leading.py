"""Task-local top-k pruning of scored name pairs."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tieout.functions.memory import release_unused_memory

# Returns the key columns that identify each row's query, followed by the candidate name column.
GroupKeysFn = Callable[[pa.RecordBatch], Sequence[pa.Array]]

# Buffer limit in pairs. Pairs of long names count as one pair per _BYTES_PER_PAIR bytes.
_PAIRS_AT_ONCE, _BYTES_PER_PAIR = 1 << 19, 96


def leading(
    batches: Iterable[pa.RecordBatch], ends: GroupKeysFn, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each query's top ``k`` pairs by ``score``, including ties.

    The buffer is bounded, so a query whose pairs are far apart in the input may keep extra pairs.
    """
    buffer, buffer_size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffer_size := buffer_size + _estimate_size(batch)) >= _PAIRS_AT_ONCE:
            buffer = [_prune_to_top_k(buffer, ends, k)]
            if _estimate_size(buffer[0]) > _PAIRS_AT_ONCE // 2:
                yield buffer.pop()
            buffer_size = sum(map(_estimate_size, buffer))
            release_unused_memory()
    if buffer_size:
        yield _prune_to_top_k(buffer, ends, k)
        release_unused_memory()


def _estimate_size(pairs: pa.RecordBatch) -> int:
    return max(len(pairs), pairs.nbytes // _BYTES_PER_PAIR)


def _prune_to_top_k(
    buffer: list[pa.RecordBatch], ends: GroupKeysFn, k: int
) -> pa.RecordBatch:
    """Deduplicate pairs and keep the top ``k`` per query, with ties. Clears ``buffer`` to avoid holding two copies."""
    pairs = pa.concat_batches(buffer)
    buffer.clear()
    *query_keys, candidate_key = (
        values.dictionary_encode().indices.to_numpy() for values in ends(pairs)
    )
    sort_keys = np.array([*query_keys, 100 - pairs["score"].to_numpy(), candidate_key])
    order = np.lexsort(sort_keys[::-1])
    *_, new_query, new_score, new_pair = np.logical_or.accumulate(
        np.diff(sort_keys[:, order], prepend=-1) != 0
    )
    query_start, tie_start = (
        np.maximum.accumulate(np.cumsum(new_pair) * mask)
        for mask in (new_query, new_score)
    )
    return pairs.take(order[new_pair & (tie_start - query_start < k)])
