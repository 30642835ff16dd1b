"""An exact self-join on edit distance that doesn't compare all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.sources.scratch import materialize


def find_similar_pairs(
    df: DataFrame, group_keys: Sequence[str], text_column: str, max_distance: int
) -> DataFrame:
    """Find row pairs in each group whose ``text_column`` differs by at most ``max_distance`` edits.

    Returns each pair once, in either order, as the structs ``a`` and ``b`` and their ``distance``.

    Uses symmetric deletion: two matching strings become equal after deleting at most
    ``max_distance`` code points from each. Rows are joined only on these deletion variants,
    regardless of group size. Many rows can share a variant only if many of them are true matches,
    so the number of candidate pairs scales with the output.

    A string of length n has about n ** max_distance / max_distance! variants, so this suits names
    and keys rather than long text.
    """
    indexed = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
    variants = indexed.selectExpr(
        "_id",
        f"xxhash64({', '.join(group_keys)}) AS scope",
        f"{text_column} AS rest",
        "1 AS cut",
    )
    for _ in range(max_distance):
        # Deletion positions never decrease, and the position past the end deletes nothing.
        positions_sql = "explode(sequence(cut, length(rest) + 1)) AS cut"
        variants = variants.selectExpr(
            "_id", "scope", "rest", positions_sql
        ).selectExpr(
            "_id",
            "scope",
            "left(rest, cut - 1) || substr(rest, cut + 1) AS rest",
            "cut",
        )
    signatures = variants.selectExpr("xxhash64(scope, rest) AS signature", "_id")
    signatures = signatures.repartition("signature").distinct()
    pairs = (
        signatures.toDF("signature", "id_a")
        .join(signatures.toDF("signature", "id_b").hint("merge"), "signature")
        .filter("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    row_structs = indexed.select("_id", F.struct(df.columns))
    for side in "ab":
        pairs = pairs.join(row_structs.toDF(f"id_{side}", side), f"id_{side}")
    return (
        pairs.filter(" AND ".join(f"a.{name} <=> b.{name}" for name in group_keys))
        .selectExpr(
            "a", "b", f"levenshtein(a.{text_column}, b.{text_column}) AS distance"
        )
        .filter(f"distance <= {max_distance}")
    )
