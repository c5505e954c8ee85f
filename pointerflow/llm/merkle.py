"""Manifest of a table as a Merkle tree, with a proof for every row.

Each row is a leaf, the digest of its values.  Runs of eight digests are
hashed together, level by level, until a single one remains per partition of
the table, and the digests of the partitions likewise lead to one root.  A
row's proof holds the digests beside its way to the root; with them, anyone
can tell from the row and the root alone whether the row was changed.

Proofs grow by pointer jumping.  Every inner node holds the digests beside
its way up to some ancestor.  Joining the nodes with themselves appends the
way that the ancestor knows, which doubles the distance, so the number of
joins grows with the logarithm of the height of the tree.  Leaves join last,
each with the node above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointerflow.llm.ranking import with_totals_before
from pointerflow.sources.shared import keep

FAN_OUT = 8
# Most copies of an ancestor in a join, so that its many descendants are spread over tasks.
MOST_COPIES = 1024
TOP = "top"


def digest(text: Column) -> Column:
    """SHA-256 of a text in lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def leaf(*values: str | Column) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value, or ``-`` if it is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(changed: Column, path: Column) -> Column:
    """The digest that a leaf leads to along a path of ``struct<before, after>``, the digests on both sides."""
    return F.aggregate(path, changed, lambda below, step: digest(F.concat(step["before"], below, step["after"])))


def beside(digests: Column, place: Column) -> Column:
    """The digests before and after one of a run, joined."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("before"),
                    F.array_join(F.slice(digests, place + 2, F.lit(FAN_OUT)), "").alias("after"))


def node(level: int, place: Column, tree: Column) -> Column:
    """Name of a node."""
    return F.concat_ws("/", F.lit(level), place, tree)


def parents_of(rows: int) -> int:
    """Number of runs that so many nodes form."""
    return -(-rows // FAN_OUT)


def grow(lowest: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Grow trees over ``lowest`` (_tree, _place, _count, _node, _digest), ``_count`` being the nodes of the tree.

    Returns the nodes of each level above, with their ``_children``, and the
    node that remains of each tree.
    """
    columns = ["_tree", "_place", "_count", "_node", "_digest"]
    level, levels = lowest.select(*columns), []
    remaining = level.where("_count = 1")
    largest = lowest.agg(F.max("_count")).first()[0] or 0
    while largest > 1:
        runs = level.where("_count > 1").groupBy(
            "_tree", F.floor(F.col("_place") / FAN_OUT).alias("_place"), F.ceil(F.col("_count") / FAN_OUT).alias("_count"),
        ).agg(F.array_sort(F.collect_list(F.struct("_place", "_node", "_digest"))).alias("_children"))
        name = node(len(levels) + 1, F.col("_place"), F.col("_tree"))
        level = keep(runs.withColumns({"_node": name, "_digest": digest(F.array_join("_children._digest", ""))}))
        levels.append(level)
        remaining = remaining.union(level.where("_count = 1").select(*columns))
        largest = parents_of(largest)
    return levels, remaining


def steps(nodes: DataFrame, level: int) -> DataFrame:
    """First step up from every child of ``nodes``, which lie on ``level``: ``_node, _level, _up, _path``."""
    return nodes.select("_children", F.col("_node").alias("_up"), F.posexplode("_children").alias("_at", "_child")).select(
        F.col("_child._node").alias("_node"), F.lit(level - 1).alias("_level"), "_up",
        F.array(beside(F.col("_children._digest"), F.col("_at"))).alias("_path"))


def reach_top(pointers: DataFrame, height: int) -> DataFrame:
    """Extend the paths of ``pointers`` to the top of a tree with ``height`` levels above its lowest nodes.

    After each join, a node points to an ancestor twice as far up, or to none
    once its path is whole.  An ancestor ``distance`` levels up has many
    descendants, but then there are few such ancestors: each is copied, and
    its descendants are dealt to the copies.
    """
    distance = 1
    while distance < height:
        copies = min(FAN_OUT ** (distance - 1), MOST_COPIES)
        ancestors = pointers.where(F.col("_level") >= distance).select(
            F.col("_node").alias("_up"), F.col("_up").alias("_beyond"), F.col("_path").alias("_further"),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy"))
        extended = pointers.where("_up is not null").withColumn("_copy", F.pmod(F.hash("_node"), F.lit(copies))) \
            .join(ancestors, ["_up", "_copy"]) \
            .select("_node", "_level", F.col("_beyond").alias("_up"), F.concat("_path", "_further").alias("_path"))
        pointers = keep(extended.union(pointers.where("_up is null")))
        distance *= 2
    return pointers


def prove(leaves: DataFrame, partition: str, order: list[str], leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that hold their digest in column ``leaf``.

    The leaves of a partition (null is one too) are put in ``order``, and
    partitions in order of their names as bytes, null first.  Rows that tie
    should have equal digests.  ``path`` lists, from the leaf upwards, the
    digests before and after it in its run (see :func:`fold`); it is empty if
    there is no other row.  Columns that have one of these names already are
    replaced; names that begin with an underscore are reserved.
    """
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    # No name is null, and null comes first.
    named = keep(leaves.select(*columns).withColumn("_tree", F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))))
    counts = named.groupBy("_tree").agg(F.count(F.lit(1)).alias("_count"))
    placed = keep(with_totals_before(named, "_tree", [*order, leaf], {"_place": F.lit(1)}, counts).withColumns(
        {"_node": node(0, F.col("_place"), F.col("_tree")), "_digest": F.col(leaf)}))
    levels, subroots = grow(placed)

    tops = subroots.select("_node", "_digest", F.col("_tree").alias("_name"), F.lit(TOP).alias("_tree"))
    trees = tops.groupBy("_tree").agg(F.count(F.lit(1)).alias("_count"))
    upper, roots = grow(keep(with_totals_before(tops, "_tree", ["_name"], {"_place": F.lit(1)}, trees)))
    root = roots.select("_node", "_digest").first()

    height = len(levels) + len(upper)
    pointers = roots.select("_node", F.lit(height).alias("_level"), F.lit(None).cast("string").alias("_up"),
                            F.array().cast("array<struct<before: string, after: string>>").alias("_path"))
    # Leaves join last; a partition with a single leaf meets the others one level above the largest ones.
    for level, nodes in enumerate([*levels[1:], *upper], 2 if levels else 1):
        pointers = pointers.union(steps(nodes, level))
    above = reach_top(keep(pointers), height).select(F.col("_node").alias("_above"), "_path")
    runs = levels[0].select(F.col("_node").alias("_above"), F.col("_children._digest").alias("_run")) if levels else \
        above.select("_above", F.array("_above").alias("_run")).where(F.lit(False))

    in_run = F.col("_count") > 1
    start = F.when(in_run, node(1, F.floor(F.col("_place") / FAN_OUT), F.col("_tree"))).otherwise(F.col("_node"))
    beside_leaf = F.array(beside(F.col("_run"), (F.col("_place") % FAN_OUT).cast("int")))
    path = F.when(in_run, F.concat(beside_leaf, "_path")).otherwise(F.col("_path"))
    within = F.slice("path", F.lit(1), F.size("path") - len(upper))
    return placed.withColumn("_above", start).join(above.join(runs, "_above", "left"), "_above").withColumn("path", path) \
        .withColumns({"subroot": fold(F.col(leaf), within), "root": F.lit(root and root["_digest"]).cast("string")}) \
        .select(*columns, "subroot", "root", "path")
