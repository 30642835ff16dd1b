"""Connected components by random contraction.

Each iteration merges every node into its neighbour with the smallest hash. This removes a constant
fraction of the nodes for any graph shape, so even long chains take O(log n) iterations.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, given edges ``(a, b)``.

    A component is identified by one of its nodes. The graph is contracted until no edges remain,
    then labels are propagated back through the contractions.
    """
    edges, contractions = _distinct_edges(edges), []
    while edges.count():
        mapping = materialize(_contract_graph(edges, seed=len(contractions)))
        contractions.append(mapping)
        edges = _distinct_edges(relabel(relabel(edges, "a", mapping), "b", mapping))

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for mapping in reversed(contractions):
        labels = materialize(relabel(mapping, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled = df.join(lookup, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return labelled.select(df.columns)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct())


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
    )
