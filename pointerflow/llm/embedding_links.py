"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two vectors close to each other fall close together on nearly every random
line.  The vectors are projected on many lines and sorted along each; a
pair collides on a line if one lies in a window around the other.  The
window and the number of collisions that a pair needs follow from the
wanted recall at the similarity threshold.  Pairs that reach the number are
verified by their cosine in double precision.

Equal vectors are compared once.  The vectors of a label are compared in
blocks, so a large label is spread over many tasks; a block returns counts
and one link per vector, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointerflow.functions.shipping import ship_by_value
from pointerflow.llm.components import components
from pointerflow.sources.shared import keep

LINES = 32
# Half the window, in typical distances between two vectors that are just similar.
WINDOW = 1.5
RECALL = 0.999
BLOCK = 2048


def needed_collisions(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """Most collisions to ask for, so that just similar pairs reach them with probability ``recall``."""
    p = math.erf(window / math.sqrt(2))
    reached = 0.0
    for count in range(lines, 0, -1):
        reached += math.comb(lines, count) * p ** count * (1 - p) ** (lines - count)
        if reached >= recall:
            return count
    return 0


def similar(queries: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    """Matrix that is true where the cosine of two unit vectors was found to be at least ``least``."""
    directions = np.random.default_rng(0).standard_normal((queries.shape[1], LINES))
    half = WINDOW * math.sqrt(2 - 2 * least)
    at, along = queries @ directions, others @ directions
    collisions = np.zeros((len(queries), len(others)), np.uint8)
    for line in range(LINES):
        order = np.argsort(along[:, line])
        placed = along[order, line]
        first = np.searchsorted(placed, at[:, line] - half, "left")
        last = np.searchsorted(placed, at[:, line] + half, "right")
        place = np.arange(len(others))
        inside = (place >= first[:, None]) & (place < last[:, None])
        collisions[:, order] += inside
    found = np.zeros(collisions.shape, bool)
    i, j = np.nonzero(collisions >= needed_collisions())
    for start in range(0, len(i), 1 << 16):
        a, b = i[start:start + (1 << 16)], j[start:start + (1 << 16)]
        found[a, b] = np.einsum("ij,ij->i", queries[a], others[b]) >= least
    return found


def reachable(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row (of ``left``) and column (of ``right``) of a link matrix can reach."""
    far = np.iinfo(np.int64).max
    while True:
        to_left = np.minimum(left, np.where(links, right, far).min(axis=1, initial=far))
        to_right = np.minimum(right, np.where(links, to_left[:, None], far).min(axis=0, initial=far))
        if (to_left == left).all() and (to_right == right).all():
            return left, right
        left, right = to_left, to_right


def compare_blocks(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks of vectors, or within one: ``id, links, smallest`` for each linked vector.

    ``links`` counts the vectors it is linked to, copies included, and
    ``smallest`` is the smallest id that it can reach within the blocks.
    """
    vectors = np.array(group["embedding"].tolist(), np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    left = (group["block"] == group["i"]).to_numpy()
    right = (group["block"] == group["j"]).to_numpy()
    links = similar(vectors[left], vectors[right], least)
    same = group["i"].iloc[0] == group["j"].iloc[0]
    if same:
        np.fill_diagonal(links, False)
    roots = reachable(links, ids[left], ids[right])
    sides = [(ids[left], links @ copies[right], roots[0])]
    if not same:
        sides.append((ids[right], links.T @ copies[left], roots[1]))
    found = pd.concat([pd.DataFrame({"id": i, "links": n, "smallest": r}) for i, n, r in sides])
    return found[found["links"] > 0]


def link(vectors: DataFrame, least: float) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine is at
    least ``least``. A vector without a label, or that is null, zero or has
    a component that is null or not finite, is linked to none. ``kept``
    marks the smallest id of every component.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0)) \
        .select("vec_id", "label", F.transform(value, lambda x: x.cast("double")).alias("embedding"))
    numbered = keep(usable.withColumn("digest", F.sha2(F.to_json("embedding"), 256)))
    classes = keep(numbered.groupBy("label", "digest").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))

    # Only vectors of equal length can be compared.
    group = ["label", "length"]
    sized = classes.withColumn("length", F.size("embedding"))
    blocks = sized.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = sized.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    spread = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        *group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "id", "copies", "embedding")
    found = keep(spread.groupBy(*group, "i", "j").applyInPandas(
        lambda pair: compare_blocks(pair, least), "id bigint, links bigint, smallest bigint"))

    roots = components(found.select(F.col("id").alias("a"), F.col("smallest").alias("b")))
    linked = classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(roots, "id", "left") \
        .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component_id", "id").alias("root"))
    known = numbered.select("vec_id", "label", "digest").join(linked, ["label", "digest"]).select("vec_id", "links", "root")
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


ship_by_value(__name__)
