"""Filter documents by perplexity under a language model trained on trusted text.

Part of the trusted text is held out from training, and a high quantile of its perplexities is used
as the threshold for each language. Roughly that fraction of good documents therefore passes,
however much low-quality text the corpus contains. Compare Wenzek et al., "CCNet" (LREC 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.frames import (
    select_id_and_text,
    lookup_join,
    deduplicate_by_id,
    select_documents,
    checkpoint_and_release,
)
from strongroom.llm.kneser_ney import KneserNeyModel

# Perplexities are rounded up into log-scale bins about 0.1% wide. An exact quantile of the bins
# then needs only their histogram, which Spark pre-aggregates before the shuffle.
_STEPS_PER_NAT = 1024


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    order: int = 3,
    quantile: float = 0.995,
    held_out_one_in: int = 5,
    min_held_out: int = 50,
) -> DataFrame:
    """Return ``doc_id, lang, n_words, perplexity, threshold, accepted`` for every document.

    ``docs`` must also have a ``lang`` column, and ``trusted_ids`` lists the ``doc_id`` of known
    good documents. These are split into training and held-out sets by text hash, so duplicates
    land in the same set and count once. A language with fewer than ``min_held_out`` held-out
    documents uses the greater of its own quantile and the global quantile. A null language, or one
    with no held-out documents, uses the global quantile.
    A document is accepted if it has words and its perplexity is at most the threshold. If the
    held-out set is empty, the threshold is null and every document with words is accepted.

    Rows with a null ID are dropped, duplicate IDs keep the lexicographically greatest text, extra
    columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text", "string(lang) AS lang")
    )
    trusted_docs = select_documents(select_id_and_text(docs), trusted_ids)
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(held_out_one_in)) == 0
    model = KneserNeyModel.train(trusted_docs.filter(~is_held_out), order=order)

    scored_docs = checkpoint_and_release(
        model.perplexities(docs).join(docs.drop("text"), "doc_id")
    )
    held_out_docs = select_documents(
        scored_docs, trusted_docs.filter(is_held_out)
    ).filter("n_words > 0")
    perplexity_bin = F.ceil(F.log("perplexity") * _STEPS_PER_NAT)
    quantile_bin = F.expr(
        f"bigint(percentile_disc({quantile}D) WITHIN GROUP (ORDER BY step))"
    )
    quantiles = checkpoint_and_release(
        held_out_docs.select("lang", "perplexity", perplexity_bin.alias("step"))
        .distinct()
        .rollup("lang")
        .agg(
            quantile_bin.alias("top_step"),
            F.count("*").alias("size"),
            F.grouping_id().alias("pool"),
        )
    )

    global_row = quantiles.filter("pool = 1").first()
    global_bin = F.lit(global_row["top_step"] if global_row else None).cast("long")
    # Small samples tend to underestimate a high quantile, so use the global one as a lower bound.
    lower_bound = F.when(F.col("size") < min_held_out, global_bin)
    language_bin = F.greatest("top_step", lower_bound).alias("top_step")
    language_thresholds = quantiles.filter("pool = 0").select("lang", language_bin)
    threshold_bin = F.coalesce("top_step", global_bin)
    return lookup_join(
        scored_docs, language_thresholds, ["lang"], "doc_id", "left"
    ).select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        F.exp(threshold_bin / _STEPS_PER_NAT).alias("threshold"),
        (
            (F.col("n_words") > 0)
            & F.coalesce(perplexity_bin <= threshold_bin, F.lit(True))
        ).alias("accepted"),
    )
