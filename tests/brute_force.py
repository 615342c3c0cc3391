"""Brute-force reference implementations used to validate the Spark jobs."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from functools import cache
from math import fsum


def compute_page_ranks(links, iterations, damping=0.85):
    """Return each page's PageRank after the given number of iterations."""
    out_degrees = Counter(src for src, _ in links)
    ranks = dict.fromkeys((page for link in links for page in link), 1 - damping)
    for _ in range(iterations):
        next_ranks = dict.fromkeys(ranks, 1 - damping)
        for src, dst in links:
            next_ranks[dst] += damping * ranks[src] / out_degrees[src]
        ranks = next_ranks
    return ranks


def find_reachable(start_nodes, adjacency):
    """Return the nodes reachable from ``start_nodes``, including the start nodes themselves."""
    visited = set(start_nodes)
    stack = list(start_nodes)
    while stack:
        unvisited = adjacency[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def build_adjacency(links):
    """Map each source node to its set of targets."""
    adjacency = defaultdict(set)
    for src, dst in links:
        adjacency[src].add(dst)
    return adjacency


def find_components(links):
    """Return the weakly connected components as ``page, component, n_pages`` rows."""
    adjacency = build_adjacency([*links, *((dst, src) for src, dst in links)])
    rows = {}
    for page in list(adjacency):
        if page not in rows:
            component = find_reachable([page], adjacency)
            component_id = min(component)
            rows.update(
                {member: (member, component_id, len(component)) for member in component}
            )
    return list(rows.values())


def find_traps(links):
    """Return the spider traps as ``page, trap, n_pages, entering_links`` rows."""
    successors = build_adjacency(links)
    predecessors = build_adjacency((dst, src) for src, dst in links)
    sources = set(successors)
    candidates = sources - find_reachable(set(predecessors) - sources, predecessors)
    reachable = {
        page: frozenset(find_reachable([page], successors)) for page in candidates
    }
    rows = []
    for group in set(reachable.values()):
        if all(reachable[page] == group for page in group):
            n_inlinks = sum(src not in group and dst in group for src, dst in links)
            rows += [(page, min(group), len(group), n_inlinks) for page in group]
    return rows


def solve_exact_least_squares(rows):
    """Return the minimum-norm least-squares coefficients for ``y, x1, ...`` rows.

    Uses exact rational arithmetic on the decimal representation of each value.
    """
    exact_rows = [[Fraction(str(value)) for value in row] for row in rows]
    design_matrix = [[Fraction(1), *row[1:]] for row in exact_rows]
    y = [row[0] for row in exact_rows]
    columns = list(zip(*design_matrix, strict=True))
    coefficients, basis = [Fraction(0)] * len(columns), []
    # The minimum-norm solution of the normal equations lies in their row space.
    for column in columns:
        equation, rhs = [_dot(column, other) for other in columns], _dot(column, y)
        for other, other_rhs in basis:
            factor = _dot(equation, other) / _dot(other, other)
            equation, rhs = [
                a - factor * b for a, b in zip(equation, other, strict=True)
            ], rhs - factor * other_rhs
        if any(equation):
            basis.append((equation, rhs))
            scale = rhs / _dot(equation, equation)
            coefficients = [
                a + scale * b for a, b in zip(coefficients, equation, strict=True)
            ]
    return [float(value) for value in coefficients]


def squared_distance(a, b):
    """Return the squared Euclidean distance between two 2D points."""
    return (a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1])


def assign_points_to_centres(points, centres):
    """Return the list of points assigned to each centre."""
    centre_keys = [_round_to_six_decimals(tuple(centre)) for centre in centres]
    clusters = [[] for _ in centres]
    for point in points:
        point_key = _round_to_six_decimals(tuple(point))
        distances = [squared_distance(point, centre) for centre in centres]
        nearest = min(reversed(range(len(centres))), key=distances.__getitem__)
        clusters[
            centre_keys.index(point_key) if point_key in centre_keys else nearest
        ].append(point)
    return clusters


def run_kmeans(points, centres, iterations):
    """Return the centres after the given number of k-means iterations."""
    for _ in range(iterations):
        centres = [
            (
                tuple(
                    fsum(coords) / len(members) for coords in zip(*members, strict=True)
                )
                if members
                else centre
            )
            for centre, members in zip(
                centres, assign_points_to_centres(points, centres), strict=True
            )
        ]
    return centres


def summarise_clusters(points, centres):
    """Return ``cx, cy, n, sse`` for each cluster."""
    return [
        (
            *centre,
            len(members),
            fsum(squared_distance(point, centre) for point in members),
        )
        for centre, members in zip(
            centres, assign_points_to_centres(points, centres), strict=True
        )
    ]


@cache
def _round_to_six_decimals(position):
    return tuple(
        Decimal(value).quantize(Decimal("1e-6"), ROUND_HALF_EVEN) for value in position
    )


def _dot(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))
