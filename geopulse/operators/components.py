"""Connected components of a graph held as DataFrames.

Contraction with pointer jumping.  In each round every component that still has
an edge hooks onto its smallest neighbour; the hooks form trees, which pointer
jumping flattens in about log2(depth) joins; then labels and edges are rewritten
to the tree roots and edges inside one component disappear.  Each round at least
halves the components that still have edges, so a chain of n vertices settles in
about log2(n) joins, not n.  Every step is distributed and staged as Parquet in
the shared folder: executors may be lost, and the optimizer keeps true sizes (its
estimate for a checkpointed join squares in every round).  The driver sees only
whether rows remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.tables import stage_table

# Far above what any graph needs (each bound covers 2^60 vertices); reaching it
# means that the labels have not settled, which is an error.
MAX_STEPS = 60


def staged(df: DataFrame) -> DataFrame:
    """One step's rows as files in the shared folder."""
    return stage_table(df, "components")


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id", label_of=None) -> DataFrame:
    """Label every vertex with the smallest label of its component.

    ``vertices`` has a ``vertex`` column; ``edges`` has ``src`` and ``dst``
    columns of the same type (either direction is enough; edges with a null or
    unknown end are ignored).  ``label_of`` maps the vertex column to its
    comparable label, unique per vertex (default: the vertex itself); it may use
    other columns of ``vertices``.  Returns ``vertex, label``.
    """
    start = F.col(vertex) if label_of is None else label_of(F.col(vertex))
    labels = staged(vertices.select(F.col(vertex).alias("v"), start.alias("label")).distinct())
    links = relabel(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")),
                    labels.select(F.col("v").alias("old"), F.col("label").alias("new")), keep_unknown=False)
    for _ in range(MAX_STEPS):
        links = staged(links.distinct())
        if links.isEmpty():
            return labels.select(F.col("v").alias(vertex), "label")
        roots = tree_roots(links)
        labels = staged(
            labels.join(roots.withColumnRenamed("old", "label"), "label", "left")
            .select("v", F.coalesce("new", "label").alias("label"))
        )
        links = relabel(links, roots, keep_unknown=True)
    raise RuntimeError(f"component labels did not settle in {MAX_STEPS} rounds")


def relabel(links: DataFrame, names: DataFrame, keep_unknown: bool) -> DataFrame:
    """Both ends of ``links`` (a, b) renamed by ``names`` (old, new); links within one name go."""
    how = "left" if keep_unknown else "inner"
    for end in ("a", "b"):
        links = links.join(names.select(F.col("old").alias(end), "new"), end, how)
        renamed = F.coalesce("new", end) if keep_unknown else F.col("new")
        links = links.withColumn(end, renamed).drop("new")
    return links.where(F.col("a") != F.col("b"))


def tree_roots(links: DataFrame) -> DataFrame:
    """Hook every label onto its smallest neighbour and follow the hooks to their roots."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hooks = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("old"), F.least("a", "b").alias("new")
    ))
    for _ in range(MAX_STEPS):
        above = hooks.select(F.col("old").alias("new"), F.col("new").alias("next"))
        jumped = staged(hooks.join(above, "new").select(
            "old", F.col("next").alias("new"), (F.col("next") != F.col("new")).alias("moved")
        ))
        hooks = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return hooks
    raise RuntimeError(f"hooks did not flatten in {MAX_STEPS} jumps")
