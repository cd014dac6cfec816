"""Deep-shallow sorting of byte strings that may share long prefixes.

Multikey quicksort orders the strings by their first bytes, eight at a time.
What is still tied at that shallow depth has a long common prefix, where
comparing byte by byte would read the same text again and again; such groups
are ordered by blind tries, which look at one branching byte per level and
compare each string in full only once.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 32


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of equal leading bytes."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def _key(s: bytes, depth: int) -> int:
    return s[depth] if depth < len(s) else -1


def _trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """The strings of ``group`` in order. A node is ``[depth, children by byte]``, a
    leaf the list of equal strings."""
    root: list = [group[0]]
    is_leaf = lambda node: not isinstance(node[-1], dict)
    for i in group[1:]:
        s, node = strings[i], root
        while not is_leaf(node):  # blind: a missing branch may be followed anywhere
            children = node[1]
            node = children.get(_key(s, node[0])) or next(iter(children.values()))
        other = strings[node[0]]
        depth = common_prefix(s, other)
        if depth == len(s) == len(other):
            node.append(i)
            continue
        parent, node = None, root
        while not is_leaf(node) and node[0] < depth:
            parent, node = node, node[1][_key(s, node[0])]
        if not is_leaf(node) and node[0] == depth:
            node[1][_key(s, depth)] = [i]
            continue
        branch = [depth, {_key(other, depth): node, _key(s, depth): [i]}]
        if parent is None:
            root = branch
        else:
            parent[1][_key(s, parent[0])] = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if is_leaf(node):
            out += node
        else:
            stack += [child for _, child in sorted(node[1].items(), key=lambda c: -c[0])]
    return out


def deep_shallow_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings, and each one's common prefix with the one before it."""
    n, width = len(strings), SHALLOW_BYTES // 8
    heads = b"".join([s[:SHALLOW_BYTES].ljust(SHALLOW_BYTES, b"\0") for s in strings])
    words = np.frombuffer(heads, ">u8").reshape(n, width).astype(np.uint64)
    order: list[int] = []
    stack = [(np.arange(n), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) == 1:
            order.append(int(group[0]))
        elif depth == width:
            order += _trie_order(strings, group.tolist())
        elif len(group):
            symbol = words[group, depth]
            pivot = symbol[len(symbol) // 2]
            low, high = symbol < pivot, symbol > pivot
            stack += [(group[high], depth), (group[~(low | high)], depth + 1), (group[low], depth)]
    ordered = [strings[i] for i in order]
    shared = [0, *map(common_prefix, ordered, ordered[1:])][:n]
    return np.array(order, np.int64), np.array(shared, np.int64)
