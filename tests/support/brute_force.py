"""Brute-force Python reference implementations of the iterative and pairwise algorithms."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import prod


def compute_page_ranks(events):
    """Return (page, inbound transitions, outbound transitions, PageRank) after 20 iterations."""
    views = {(e.user_id, e.timestamp, e.page_id) for e in events if e.event_type == 0}
    views = sorted(view for view in views if None not in view)
    transitions = [
        (page, next_page)
        for (user, time, page), (next_user, next_time, next_page) in pairwise(views)
        if user == next_user and page != next_page and next_time - time <= 1800
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in transitions) for endpoint in (0, 1)
    )
    pages = {page for _, _, page in views}
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        dangling_mass = sum(scores[page] for page in pages if not out_degree[page])
        contributions = dict.fromkeys(pages, dangling_mass / len(pages))
        for source, target in transitions:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    return [(page, in_degree[page], out_degree[page], scores[page]) for page in pages]


def compute_click_factors(events):
    """Return (field, value, views, clicks, factor) after 10 fitting iterations."""
    fields = ("placement_id", "banner_id", "page_id")

    def count_by_cell(event_type):
        ids = (
            [getattr(e, f) for f in fields]
            for e in events
            if e.event_type == event_type
        )
        return Counter(
            tuple(zip(fields, values)) for values in ids if None not in values
        )

    views, clicks = count_by_cell(0), count_by_cell(1)
    base_ctr = sum(clicks[cell] for cell in views) / views.total()
    cells_by_feature = defaultdict(list)
    for cell in views:
        for feature in cell:
            cells_by_feature[feature].append(cell)

    def sum_counts(counts, feature):
        return sum(counts[cell] for cell in cells_by_feature[feature])

    factors = dict.fromkeys(cells_by_feature, 1.0)
    for field in fields * 10:
        for feature in (feature for feature in factors if feature[0] == field):
            expected_clicks = sum(
                views[cell]
                * base_ctr
                * prod(factors[other] for other in cell if other != feature)
                for cell in cells_by_feature[feature]
            )
            factors[feature] = (1 + sum_counts(clicks, feature)) / (1 + expected_clicks)
    return [
        (*key, sum_counts(views, key), sum_counts(clicks, key), factors[key])
        for key in factors
    ]


def find_connected_components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_click_rings(clicks):
    """Return (user, ring, ring size, degree) by comparing every pair of users."""
    click_keys = defaultdict(set)
    for click in clicks:
        click_keys[click.user_id].add(
            (click.banner_id, click.page_id, click.timestamp // 60)
        )
    edges = [
        (a, b)
        for a, b in combinations(click_keys, 2)
        if len(click_keys[a] & click_keys[b]) >= 3
    ]
    rings = find_connected_components(edges)
    ring_sizes = Counter(rings.values())
    degrees = Counter(user for edge in edges for user in edge)
    return [
        (user, ring, ring_sizes[ring], degrees[user]) for user, ring in rings.items()
    ]


def label_views(events):
    """Return (user, banner, placement, page, time, clicked) for each distinct view with no nulls."""
    complete_events = {
        (e.event_type, (e.user_id, e.banner_id, e.placement_id, e.page_id), e.timestamp)
        for e in events
        if None not in e
    }
    clicks = [
        (key, time) for event_type, key, time in complete_events if event_type == 1
    ]
    return [
        (
            *key,
            time,
            any(
                key == click_key and 0 <= click_time - time <= 1800
                for click_key, click_time in clicks
            ),
        )
        for event_type, key, time in complete_events
        if event_type == 0
    ]
