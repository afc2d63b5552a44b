"""A plain sequential agglomerative clusterer, the definition the Spark rounds must match."""

from __future__ import annotations


def sequential_tree(n: int, dist: dict[tuple[int, int], float], linkage: str, decimals: int = 12):
    """Merge the closest pair (rounded distances, ties to the smallest id pair) until one cluster.

    ``dist`` maps leaf pairs (i < j) to distances. Returns (left_id, right_id, height, size) rows.
    """
    members = {i: [i] for i in range(n)}
    node = {i: i for i in range(n)}
    out = []

    def between(x, y):
        vals = [dist[(min(p, q), max(p, q))] for p in members[x] for q in members[y]]
        if linkage == "average":
            return sum(vals) / len(vals)
        if linkage == "complete":
            return max(vals)
        return min(vals)

    cache = {}
    for x in members:
        for y in members:
            if x < y:
                cache[(x, y)] = between(x, y)
    step = 0
    while len(members) > 1:
        (a, b), h = min(cache.items(), key=lambda kv: (round(kv[1], decimals), kv[0][0], kv[0][1]))
        na, nb = node[a], node[b]
        members[a] = members[a] + members.pop(b)
        out.append((min(na, nb), max(na, nb), h, len(members[a])))
        node[a] = n + step
        node.pop(b)
        step += 1
        cache = {k: v for k, v in cache.items() if a not in k and b not in k}
        for y in members:
            if y != a:
                cache[(min(a, y), max(a, y))] = between(a, y)
    return out
