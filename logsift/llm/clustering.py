"""Groups embeddings around centroids by exact whole-number arithmetic.

Each round builds a vantage-point tree over the centroids and broadcasts it.
Every vector searches the tree best-first and leaves out the branches that
cannot hold a centroid as near as the best one so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.frames import append_columns
from logsift.llm.vectors import is_finite_vector, matrix, reduced
from logsift.session import stored
from logsift.sources.tables import read_table

LEAF = 4
# Entries up to this size keep squared distances of up to 64 entries within 64 bits.
LARGEST_ENTRY = 1 << 27
# Distances are compared with bounds as floating-point numbers; their rounding stays far below this.
_SLACK = 1e-3

# A node: the centroids that it holds itself, the first of which is its vantage
# point, and for each child its number and the least and greatest distance of
# the child's centroids from the vantage point.
Node = tuple[list[int], list[tuple[int, float, float]]]


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """Nodes of a vantage-point tree over the rows of ``centroids``; the root comes first."""
    nodes: list[Node] = []

    def grow(members: np.ndarray) -> int:
        number = len(nodes)
        nodes.append(([], []))
        if len(members) <= LEAF:
            nodes[number] = (members.tolist(), [])
            return number
        vantage, rest = members[0], members[1:]
        distances = np.sqrt(((centroids[rest] - centroids[vantage]) ** 2).sum(axis=1))
        order = np.argsort(distances, kind="stable")
        halves = np.array_split(order, 2)
        children = [(grow(np.sort(rest[h])), float(distances[h].min()), float(distances[h].max())) for h in halves]
        nodes[number] = ([int(vantage)], children)
        return number

    grow(np.arange(len(centroids)))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the smallest number.

    Each vector visits the node with its own least bound next, until that bound
    is greater than its best distance.  An equal bound is still visited, as it
    may hold an equally near centroid of a smaller number.  Vectors that visit
    the same node are computed together.
    """
    rows = np.arange(len(vectors))
    bounds = np.full((len(vectors), len(nodes)), np.inf)
    bounds[:, 0] = 0
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(centroids))
    while len(rows):
        node = bounds[rows].argmin(axis=1)
        open_ = bounds[rows, node] <= np.sqrt(best[rows]) + _SLACK
        rows, node = rows[open_], node[open_]
        for at in np.unique(node):
            here = rows[node == at]
            held, children = nodes[at]
            for centroid in held:
                distance = ((vectors[here] - centroids[centroid]) ** 2).sum(axis=1)
                nearer = (distance < best[here]) | ((distance == best[here]) & (centroid < number[here]))
                best[here[nearer]], number[here[nearer]] = distance[nearer], centroid
            for child, least, greatest in children:
                # An inner node holds only its vantage point, so ``distance`` is the one to it.
                away = np.sqrt(distance)
                bounds[here, child] = np.maximum(bounds[here, at], np.maximum(least - away, away - greatest))
            bounds[here, at] = np.inf
    return number, best


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each entry x as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; null ids come last."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(F.col("vec_id").isNull(), order, "x").limit(count).select("x").collect()
    return np.array([r.x for r in rows], np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector; distance is squared."""
    tree = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        cluster, distance = nearest(matrix(batch["x"]), *tree.value) if batch.num_rows else ([], [])
        return [pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]

    return append_columns(vectors, ["vec_id"], "cluster INT, distance BIGINT", compute)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down in every component; a centroid without vectors stays.

    Tasks add up their own vectors, so a crowded cluster costs no more than others.
    """
    tree = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch["x"])
                number, _ = nearest(rows, *tree.value)
                np.add.at(total, number, np.hstack([rows, np.ones((len(rows), 1), np.int64)]))
        return total

    total = reduced(vectors.select("x"), sums, np.add)
    counts = total[:, -1:]
    return np.where(counts > 0, total[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (vec_id, x) after so many rounds, and the final centroids.

    ``x`` holds whole numbers, all lists of one length.  With fewer vectors
    than ``clusters`` each starts a cluster of its own.  Equal vectors always
    share a cluster.  There must be at least one vector.
    """
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return assign(vectors, centroids), centroids


def usable_vectors(embeddings: DataFrame, length: int = 64) -> DataFrame:
    """(vec_id, x) of the vectors with exactly ``length`` finite entries; other rows are left out.

    An entry too large for exact distances stops the job.
    """
    kept = embeddings.where(is_finite_vector(F.col("embedding")) & (F.size("embedding") == length))
    whole = kept.select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    fits = F.forall("x", lambda x: F.abs(x) <= LARGEST_ENTRY)
    return stored(whole.where(F.when(fits, F.lit(True)).otherwise(F.raise_error(F.lit("an embedding entry is too large")))), "vectors")


def clustered_embeddings(spark, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the spread and the digest of its centroid."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    columns = "vec_id BIGINT, cluster INT, distance BIGINT, cluster_inertia BIGINT, inertia BIGINT, centroid_sha256 STRING"
    if vectors.isEmpty():
        return spark.createDataFrame([], columns)
    found, centroids = cluster_vectors(vectors)
    assigned = stored(found, "clusters")
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    each = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        each([spread.get(i, 0) for i in range(len(centroids))]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("bigint").alias("inertia"),
        each(digests).alias("centroid_sha256"),
    )
