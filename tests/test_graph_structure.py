"""Components, parts, triangles, cores and distances against plain searches."""

import random
from collections import Counter

import pytest

from tessel.operators.balance import balanced_partition

SCHEMA = "vertex_id bigint, line_no bigint, neighbors array<bigint>"


def random_lines(seed, n, edges, cycles=()):
    """Adjacency lines with a hub, repeats, self-loops, nulls and given cycles."""
    rng = random.Random(seed)
    lines = [(rng.randrange(n), [rng.randrange(n) for _ in range(rng.randrange(4))]) for _ in range(edges // 2)]
    lines += [(0, [rng.randrange(n) for _ in range(n)]), (1, None), (2, [2, None, 3, 3]), (n + 5, [])]
    for start, size in cycles:
        lines += [(start + k, [start + (k + 1) % size]) for k in range(size)]
    rng.shuffle(lines)
    return lines


GRAPHS = {"random": random_lines(1, 120, 150), "long cycles": random_lines(2, 60, 40, [(200, 25), (300, 9), (10, 12)]),
          "chain": [(k, [k + 1]) for k in range(12)] + [(12, [11]), (5, [4])], "empty": []}


@pytest.fixture(params=GRAPHS, scope="module")
def graph(request, spark):
    lines = GRAPHS[request.param]
    out = {v: set() for v, _ in lines}
    for v, near in lines:
        out[v] |= {w for w in near or [] if w is not None}
    for near in list(out.values()):
        for w in near:
            out.setdefault(w, set())
    return spark.createDataFrame([(v, k, near) for k, (v, near) in enumerate(lines)], SCHEMA), out


def linked(out):
    near = {v: set() for v in out}
    for v in out:
        for w in out[v] - {v}:
            near[v].add(w)
            near[w].add(v)
    return near


def reached(out, v):
    found, todo = {v}, [v]
    while todo:
        for w in out[todo.pop()] - found:
            found.add(w)
            todo.append(w)
    return found


def test_parts_are_even_settled_and_cut_few_edges(graph):
    adj, out = graph
    part = dict(map(tuple, balanced_partition(adj).collect()))
    assert set(part) == set(out) and set(part.values()) <= set(range(10))
    total, sizes = len(out), Counter(part.values())
    limit = -(-11 * total // 100)
    assert max(sizes.values(), default=0) <= limit
    edges = [(v, w) for v in out for w in out[v] - {v}]
    ranges = {v: 10 * r // total for r, v in enumerate(sorted(out))}
    assert sum(part[v] != part[w] for v, w in edges) <= sum(ranges[v] != ranges[w] for v, w in edges)
    pull = {v: Counter() for v in out}
    for v, w in edges:
        pull[v][part[w]] += 1
        pull[w][part[v]] += 1
    restless = [v for v in out if any(pull[v][p] > pull[v][part[v]] for p in range(10) if sizes[p] < limit)]
    assert len(restless) <= total / 100
