"""Brute-force reference implementations of the algorithms, written from their published definitions."""

import math
from collections import Counter
from itertools import groupby

import numpy as np


def distances_from(point: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.square(values - value) for values, value in zip(points.T, point))
    )


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin([distances_from(centre, points) for centre in centres], axis=0)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_squares(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    return np.square(points - cluster_means(points, labels)[cluster_indices]).sum()


def run_lloyd_kmeans(
    points: np.ndarray, centres: np.ndarray, max_iter: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centres and the labels from the last iteration."""
    centres, previous_labels = centres.copy(), None
    for _ in range(max_iter):
        labels = nearest_centre(points, centres)
        centres[np.unique(labels)] = cluster_means(points, labels)
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
    return centres, labels


def kmeans(points: np.ndarray, k: int, n_init: int = 10) -> np.ndarray:
    """Run k-means++ ``n_init`` times and return the labels with the lowest within-cluster sum of squares."""
    rng, fits = np.random.default_rng(7), []
    for _ in range(n_init):
        centres = [points[rng.integers(len(points))]]
        while len(centres) < k:
            cost = (
                np.min([distances_from(centre, points) for centre in centres], axis=0)
                ** 2
            )
            centres.append(points[rng.choice(len(points), p=cost / cost.sum())])
        fits.append(run_lloyd_kmeans(points, np.array(centres))[1])
    return min(fits, key=lambda labels: within_squares(points, labels))


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return one row per point: mean intra-cluster distance, mean nearest-cluster distance and silhouette score."""
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    result = []
    sizes = np.bincount(cluster_indices)
    for point, cluster in zip(points, cluster_indices):
        sums = np.bincount(cluster_indices, distances_from(point, points))
        intra = sums[cluster] / max(sizes[cluster] - 1, 1)
        inter = np.delete(sums / sizes, cluster).min()
        is_defined = sizes[cluster] > 1 and max(intra, inter) > 0
        result.append(
            (intra, inter, (inter - intra) / max(intra, inter) if is_defined else 0.0)
        )
    return np.array(result)


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    k = len(set(labels))
    wcss = within_squares(points, labels)
    return (
        (np.square(points - points.mean(axis=0)).sum() - wcss)
        / (k - 1)
        / (wcss / (len(points) - k))
    )


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    means = cluster_means(points, labels)
    scatter = [
        distances_from(mean, points[labels == label]).mean()
        for label, mean in zip(np.unique(labels), means)
    ]
    clusters = range(len(means))
    return np.mean(
        [
            max(
                (scatter[i] + scatter[j]) / math.dist(means[i], means[j])
                for j in clusters
                if j != i
            )
            for i in clusters
        ]
    )


def ward_cuts(points: np.ndarray, k_values: range) -> dict[int, np.ndarray]:
    """Run agglomerative clustering with Ward linkage and return the labels for each cluster count in ``k_values``."""
    means = np.array(points, order="F")
    sizes = np.ones(len(points))
    labels = np.arange(len(points))

    def find_best_merge(cluster: int) -> tuple[int, float]:
        costs = np.where(
            sizes > 0, sizes * sizes[cluster] / (sizes + sizes[cluster]), np.nan
        )
        costs *= distances_from(means[cluster], means) ** 2
        costs[cluster] = np.inf
        return np.nanargmin(costs), np.nanmin(costs)

    nearest, merge_costs = map(np.array, zip(*map(find_best_merge, labels)))
    cuts = {}
    for n_clusters in range(len(points) - 1, min(k_values) - 1, -1):
        target = merge_costs.argmin()
        source = nearest[target]
        means[target] = np.average(
            means[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target], sizes[source], merge_costs[source] = (
            sizes[target] + sizes[source],
            0,
            np.inf,
        )
        labels = np.where(labels == source, target, labels)
        for stale in np.flatnonzero(np.isin(nearest, [target, source]) & (sizes > 0)):
            nearest[stale], merge_costs[stale] = find_best_merge(stale)
        if n_clusters in k_values:
            cuts[n_clusters] = labels
    return cuts


def core_distances(points: np.ndarray, min_samples: int) -> np.ndarray:
    return np.array(
        [
            np.partition(distances_from(point, points), min_samples)[min_samples]
            for point in points
        ]
    )


def spanning_tree(
    points: np.ndarray, core_dists: np.ndarray
) -> list[tuple[float, int, int]]:
    """Return the mutual reachability minimum spanning tree (Prim's algorithm) as edges in ascending weight order."""
    min_dists = np.full(len(points), np.inf)
    source = np.zeros(len(points), int)
    unvisited = np.ones(len(points), bool)
    edges, current = [], 0
    for _ in range(len(points) - 1):
        unvisited[current], min_dists[current] = False, np.inf
        reachability = np.maximum(
            np.maximum(distances_from(points[current], points), core_dists),
            core_dists[current],
        )
        is_closer = unvisited & (reachability < min_dists)
        min_dists[is_closer], source[is_closer] = reachability[is_closer], current
        current = min_dists.argmin()
        edges.append((min_dists[current], source[current], current))
    return sorted(edges)


class _Component:
    """A connected component at one density level, with the most stable selection of its subclusters."""

    def __init__(
        self,
        members: list[int],
        mass: float = 0.0,
        inner: tuple[float, list] = (0.0, []),
    ) -> None:
        self.members = members
        self.mass = mass
        self.inner = inner

    def best(self, density: float) -> tuple[float, list]:
        stability = self.mass - len(self.members) * density
        return (
            (stability, [self.members])
            if stability >= self.inner[0] or not self.inner[1]
            else self.inner
        )


def hdbscan(points: np.ndarray, min_cluster_size: int, min_samples: int) -> np.ndarray:
    """Return HDBSCAN labels by merging spanning tree edges in ascending weight order, with ties merged together."""
    return labels_from_tree(
        spanning_tree(points, core_distances(points, min_samples)), min_cluster_size
    )


def labels_from_tree(
    edges: list[tuple[float, int, int]], min_cluster_size: int
) -> np.ndarray:
    parent = list(range(len(edges) + 1))
    components = {point: _Component([point]) for point in parent}

    def find(point: int) -> int:
        while parent[point] != point:
            parent[point] = point = parent[parent[point]]
        return point

    for distance, tied_edges in groupby(edges, key=lambda edge: edge[0]):
        density, root_pairs = 1 / distance if distance else math.inf, [
            (find(a), find(b)) for _, a, b in tied_edges
        ]
        for a, b in root_pairs:
            parent[find(a)] = find(b)
        for root, child_roots in groupby(
            sorted({node for pair in root_pairs for node in pair}, key=find), key=find
        ):
            children = [components.pop(node) for node in child_roots]
            clusters = [
                child for child in children if len(child.members) >= min_cluster_size
            ]
            merged = components[root] = _Component(
                sum((child.members for child in children), [])
            )
            if len(clusters) == 1:
                merged.mass = (
                    clusters[0].mass
                    + (len(merged.members) - len(clusters[0].members)) * density
                )
                merged.inner = clusters[0].inner
            else:
                best = [child.best(density) for child in clusters]
                merged.mass = len(merged.members) * density
                merged.inner = sum(score for score, _ in best), [
                    members for _, chosen in best for members in chosen
                ]

    labels = np.full(len(parent), -1)
    for label, members in enumerate(components[find(0)].inner[1]):
        labels[members] = label
    return labels


def adjusted_rand(left: np.ndarray, right: np.ndarray) -> float:
    both, a, b = (
        sum(math.comb(n, 2) for n in Counter(labels).values())
        for labels in (zip(left, right), left, right)
    )
    expected = a * b / math.comb(len(left), 2)
    return 1.0 if a == b == both else (both - expected) / ((a + b) / 2 - expected)


def adjusted_mutual_info(left: np.ndarray, right: np.ndarray) -> float:
    total = len(left)
    row_sums = Counter(left)
    column_sums = Counter(right)

    def mi_term(n: int, a: int, b: int) -> float:
        return n / total * math.log(n * total / (a * b))

    def log_comb(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    observed = sum(
        mi_term(n, row_sums[a], column_sums[b])
        for (a, b), n in Counter(zip(left, right)).items()
    )
    expected = sum(
        mi_term(n, a, b)
        * math.exp(log_comb(a, n) + log_comb(total - a, b - n) - log_comb(total, b))
        for a in row_sums.values()
        for b in column_sums.values()
        for n in range(max(1, a + b - total), min(a, b) + 1)
    )
    entropy = (
        sum(mi_term(n, n, n) for n in [*row_sums.values(), *column_sums.values()]) / 2
    )
    return (observed - expected) / (entropy - expected) if entropy != expected else 1.0


def normalize_axis_signs(axes: np.ndarray) -> np.ndarray:
    """Flip each row's sign as needed so that its largest-magnitude entry is positive."""
    return (
        axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    )


def neighbour_recall(
    points: np.ndarray, embedding: np.ndarray, k: int, every: int = 1
) -> float:
    """Return the mean fraction of a point's ``k`` nearest neighbours that are preserved in the embedding."""

    def find_knn(vectors: np.ndarray, row: int) -> set[int]:
        return set(
            np.argpartition(distances_from(vectors[row], vectors), k)[: k + 1]
        ) - {row}

    return np.mean(
        [
            len(find_knn(points, row) & find_knn(embedding, row)) / k
            for row in range(0, len(points), every)
        ]
    )


def density_levels(
    points: np.ndarray, labels: np.ndarray, min_cluster_size: int, min_samples: int
) -> tuple[np.ndarray, dict]:
    """Return the distance at which each point first joins a cluster and each cluster last becomes one component."""
    component, point_levels, cluster_levels = (
        np.arange(len(points)),
        np.full(len(points), np.inf),
        {},
    )
    for level, edges in groupby(
        spanning_tree(points, core_distances(points, min_samples)),
        key=lambda edge: edge[0],
    ):
        for _, a, b in edges:
            component[component == component[a]] = component[b]
        in_cluster = np.bincount(component)[component] >= min_cluster_size
        point_levels[in_cluster] = np.minimum(point_levels[in_cluster], level)
        counts = Counter(
            label
            for label, _ in set(
                zip(labels[in_cluster].tolist(), component[in_cluster].tolist())
            )
        )
        cluster_levels = {
            label: cluster_levels.get(label, level)
            for label, n in counts.items()
            if n == 1 and label >= 0
        }
    return point_levels, cluster_levels
