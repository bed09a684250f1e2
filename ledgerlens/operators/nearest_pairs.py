"""Executor-side greedy matching by time. Pickled by value, so it does not import Spark."""

import heapq
from collections import deque
from itertools import groupby

import pyarrow as pa

ORDER_FIELDS = ("order_id", "order_at", "total_price")
TIE_BREAKERS = ("order_id", "total_price", "transaction_id")
_SORT_COLUMNS = ("amount", "at", "is_order", *TIE_BREAKERS)


def settle_blocks(items: pa.Table, width: int, reach: int) -> pa.Table:
    """Match events to orders per ``(amount, block_start)`` where other blocks cannot interfere.

    Returns one row per match (the event row populated with the order's fields), plus the rows of
    unresolved items. Items with no possible match are dropped.
    """
    items = items.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
    timestamps = items["at"].to_pylist()
    is_order = items["is_order"].to_pylist()
    block_keys = list(
        zip(items["amount"].to_pylist(), items["block_start"].to_pylist())
    )
    pairs, unresolved = [], []
    for (_, start), row_indices in groupby(
        range(len(block_keys)), block_keys.__getitem__
    ):
        groups = [
            deque(group)
            for _, group in groupby(row_indices, lambda i: (timestamps[i], is_order[i]))
        ]
        block_pairs, block_unresolved = _match_block(
            groups, timestamps, is_order, start - 1, start + width, reach
        )
        pairs += block_pairs
        unresolved += block_unresolved

    def take_rows(indices) -> pa.Table:
        return items.take(pa.array(indices, pa.int64()))

    matched = take_rows([event for event, _ in pairs])
    orders = take_rows([order for _, order in pairs])
    for name in ORDER_FIELDS:
        matched = matched.set_column(
            items.column_names.index(name), items.field(name), orders[name]
        )
    return pa.concat_tables([matched, take_rows(unresolved)])


def _match_block(groups, timestamps, is_order, lower_bound, upper_bound, reach):
    """Greedily match one block, closest pair first; return the pairs and the unresolved items.

    Each group holds the row indices for one side and timestamp, in tie-break order. The closest
    unmatched pair is always in adjacent groups, so only those are pushed onto the heap. Rows
    outside the bounds are not visible, so a pair is deferred if its distance to a bound is no
    greater than its own gap, and that bound is then tightened to exclude the pair.
    """
    group_times = [timestamps[group[0]] for group in groups]
    group_is_order = [is_order[group[0]] for group in groups]
    prev_node = list(range(-1, len(groups) - 1))
    next_node = list(range(1, len(groups) + 1))
    heap, pairs = [], []

    def push_candidate(a, b):
        if (
            a >= 0
            and b < len(groups)
            and group_is_order[a] != group_is_order[b]
            and group_times[b] - group_times[a] < reach
        ):
            event, order = (b, a) if group_is_order[a] else (a, b)
            heapq.heappush(
                heap,
                (
                    group_times[b] - group_times[a],
                    group_times[event],
                    group_times[order],
                    event,
                    order,
                ),
            )

    def unlink(node):
        if prev_node[node] >= 0:
            next_node[prev_node[node]] = next_node[node]
        if next_node[node] < len(groups):
            prev_node[next_node[node]] = prev_node[node]
        push_candidate(prev_node[node], next_node[node])

    for node in range(len(groups)):
        push_candidate(node, node + 1)
    while heap:
        gap, event_at, order_at, event, order = heapq.heappop(heap)
        if not (groups[event] and groups[order]):
            continue
        pair_start = min(event_at, order_at)
        pair_end = max(event_at, order_at)
        if pair_start - lower_bound <= gap:
            lower_bound = max(lower_bound, pair_end)
        elif upper_bound - pair_end <= gap:
            upper_bound = min(upper_bound, pair_start)
        else:
            while groups[event] and groups[order]:
                pairs.append((groups[event].popleft(), groups[order].popleft()))
            for node in (event, order):
                if not groups[node]:
                    unlink(node)

    unmatched = (item for group in groups for item in group)
    return pairs, [
        i
        for i in unmatched
        if not lower_bound + reach <= timestamps[i] <= upper_bound - reach
    ]
