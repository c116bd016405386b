"""Density-based clustering: exact HDBSCAN (Campello, Moulavi and Sander, 2013).

Each block first contracts its points into about one fragment per density peak (``fragments``) and finds the
low-weight edges between them (``edges``). The hierarchy over the fragments is then built in memory if
there are few enough (``collected``), and entirely with shuffles otherwise (``distributed``). Both
produce the same clusters. As in the paper, edges of equal weight are removed simultaneously, so the
result does not depend on row order or partitioning.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.columns import NOISE_LABEL
from cohortwise.operators.neighbours import Blocks, partition_into_blocks
from cohortwise.runtime import TooLargeError

_LEVEL_COLUMNS = ("core", "join_distance", "cluster_end")


@dataclass(frozen=True)
class DensityFit:
    """The distinct points with their ``core`` distance and ``cluster``, numbered from 0 by size or -1 for noise.

    ``join_distance`` is the smallest distance threshold at which a point belongs to a connected component of at least
    the minimum cluster size. ``cluster_end`` is the smallest at which its cluster is still one such component.
    """

    points: DataFrame
    n_clusters: int
