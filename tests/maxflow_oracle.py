"""Plain-Python checks for allocation tests: brute force and Dinic's max flow."""

from __future__ import annotations

import itertools
import sys
from collections import deque


def brute_force(campaign_caps: dict, cell_caps: dict, edges: list[tuple]) -> int:
    """Largest total over all integer assignments of tiny problems; edges are (campaign, cell, bound)."""
    best = 0
    ranges = [range(0, min(b, campaign_caps[c], cell_caps[s]) + 1) for c, s, b in edges]
    for xs in itertools.product(*ranges):
        used_c, used_s = {}, {}
        for (c, s, _), x in zip(edges, xs):
            used_c[c] = used_c.get(c, 0) + x
            used_s[s] = used_s.get(s, 0) + x
        if all(v <= campaign_caps[c] for c, v in used_c.items()) and all(v <= cell_caps[s] for s, v in used_s.items()):
            best = max(best, sum(xs))
    return best


def dinic(campaign_caps: dict, cell_caps: dict, edges: list[tuple]) -> int:
    """Maximum flow of the bipartite problem."""
    sys.setrecursionlimit(1_000_000)
    ids: dict = {}

    def nid(k):
        return ids.setdefault(k, len(ids))

    src, snk = nid("source"), nid("sink")
    arcs = [(src, nid(("c", c)), v) for c, v in campaign_caps.items()]
    arcs += [(nid(("s", s)), snk, v) for s, v in cell_caps.items()]
    arcs += [(nid(("c", c)), nid(("s", s)), b) for c, s, b in edges]
    n = len(ids)
    g = [[] for _ in range(n)]
    to, cap = [], []
    for u, v, c in arcs:
        g[u].append(len(to)); to.append(v); cap.append(c)
        g[v].append(len(to)); to.append(u); cap.append(0)
    flow = 0
    while True:
        level = [-1] * n
        level[src] = 0
        q = deque([src])
        while q:
            u = q.popleft()
            for i in g[u]:
                if cap[i] > 0 and level[to[i]] < 0:
                    level[to[i]] = level[u] + 1
                    q.append(to[i])
        if level[snk] < 0:
            return flow
        it = [0] * n

        def push(u, f):
            if u == snk:
                return f
            while it[u] < len(g[u]):
                i = g[u][it[u]]
                v = to[i]
                if cap[i] > 0 and level[v] == level[u] + 1:
                    d = push(v, min(f, cap[i]))
                    if d:
                        cap[i] -= d
                        cap[i ^ 1] += d
                        return d
                it[u] += 1
            return 0

        while True:
            f = push(src, float("inf"))
            if not f:
                break
            flow += f
