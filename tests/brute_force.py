"""Brute-force reference implementations of the geometric and graph algorithms."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable


def miles(a: dict, b: dict) -> float:
    """Return the haversine distance in miles between two rows, or infinity if either lacks valid coordinates."""
    for point in (a, b):
        latitude = point.get("latitude")
        longitude = point.get("longitude")
        if (
            latitude is None
            or longitude is None
            or not (abs(latitude) <= 90 and abs(longitude) <= 180)
        ):
            return math.inf
    hav_lat, hav_lon = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2
        for axis in ("latitude", "longitude")
    )
    cos_product = math.cos(math.radians(a["latitude"])) * math.cos(
        math.radians(b["latitude"])
    )
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(hav_lat + cos_product * hav_lon)))


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(node_labels: Iterable[tuple]) -> set[frozenset]:
    """Group (node, label) pairs into sets of nodes that share a label."""
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))
