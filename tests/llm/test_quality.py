"""Tests for the sharded Kneser-Ney model against a reference, and for perplexity thresholds."""

import math

import pytest
from pyspark.sql import functions as F

from strongroom.llm.kneser_ney import KneserNeyModel
from strongroom.llm.quality import score_quality
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import tuples


def test_reference_model_probabilities_sum_to_one_per_context(rng):
    model = brute_force.KneserNey(
        [generate_text(rng, 80) for _ in range(30)], order=3, max_words=60
    )
    for context in [("^", "^"), (b"w1", b"w2"), ("?", b"w1"), (b"w9", b"w9")]:
        total = sum(
            model.probability((*context, word)) for word in (*model.known, "?", "$")
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "head", "waves"), [(3, 150, 2), (2, 10_000, 1), (5, 40, 1), (2, 0, 1)]
)
def test_sharded_model_perplexities_match_reference(spark, rng, order, head, waves):
    train_texts = EDGE_CASE_TEXTS | {
        n: generate_text(rng, 90) + ". The END!" for n in range(60)
    }
    texts = EDGE_CASE_TEXTS | {
        n: generate_text(rng, 40, vocabulary=500) for n in range(30)
    }
    texts |= {30: train_texts[0], 31: "w1 " * 700}
    model = KneserNeyModel.train(
        documents(spark, train_texts), order=order, head_words=head, words_per_shard=250
    )
    assert model.shards > 20
    actual = tuples(
        model.perplexities(
            make_dirty_docs(spark, texts), waves=waves, words_per_task=40
        )
    )
    reference = brute_force.KneserNey(list(train_texts.values()), order)
    assert actual == [
        (
            doc_id,
            len(reference.words(text)),
            pytest.approx(reference.perplexity(text), rel=1e-5),
        )
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize(("order", "n_words"), [(3, 501_000), (5, 5_000)])
def test_large_vocabulary_keeps_separate_counts_per_word(spark, order, n_words):
    starts = range(0, n_words, 1_000)
    train_texts = {
        start: " ".join(f"w{n}" for n in range(start, start + 1_000))
        for start in starts
    }
    texts = {0: "w7 w8 w9", 1: "w9 w8 w7", 2: "x7 x8 x9"}
    model = KneserNeyModel.train(documents(spark, train_texts), order=order)
    actual = [row[-1] for row in tuples(model.perplexities(documents(spark, texts)))]
    in_order, reordered, unseen = actual
    assert in_order < min(reordered, unseen)
    reference = brute_force.KneserNey(list(train_texts.values()), order)
    assert actual == pytest.approx(
        list(map(reference.perplexity, texts.values())), rel=1e-5
    )


def test_threshold_is_per_language_quantile_of_held_out_perplexity(
    spark, rng, as_if_huge
):
    texts = {
        n: generate_text(rng, 60, vocabulary=20 if n % 2 else 400) for n in range(400)
    }
    # The low-quality documents are synthetic.
    texts |= {
        500: "#$ ".join(map(str, range(60))),
        501: None,
        502: " ",
        503: texts[1],
        505: texts[0],
    }
    language = F.expr(
        "CASE WHEN doc_id = 503 THEN NULL WHEN doc_id % 2 = 0 THEN 'rich' ELSE 'plain' END"
    )
    docs = make_dirty_docs(spark, texts).withColumn("lang", language)
    trusted_ids = spark.range(2, 400).toDF("doc_id")
    verdicts = (
        score_quality(docs, trusted_ids, quantile=0.9, min_held_out=20)
        .toPandas()
        .set_index("doc_id")
    )
    assert sorted(verdicts.index) == sorted(texts)

    held_out_ids = docs.where(
        "doc_id BETWEEN 2 AND 399 AND pmod(xxhash64(text), 5) = 0"
    ).select("doc_id")
    held_out = verdicts.loc[[doc_id for (doc_id,) in tuples(held_out_ids.distinct())]]
    groups = {
        0: held_out[held_out.lang == "rich"],
        1: held_out[held_out.lang == "plain"],
        503: held_out,
    }
    for doc_id, group in groups.items():
        quantile = sorted(group.perplexity)[math.ceil(0.9 * len(group)) - 1]
        assert quantile <= verdicts.threshold[doc_id] < quantile * 1.001
    assert list(verdicts.accepted[[500, 501, 502, 503, 505]]) == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert verdicts.perplexity[505] == verdicts.perplexity[0]


def test_rare_language_threshold_is_max_of_language_and_pooled_quantiles(spark, rng):
    vocab_sizes = [60] * 600 + [5_000] * 40 + [4] * 40
    texts = {
        n: generate_text(rng, 60, vocabulary=size) for n, size in enumerate(vocab_sizes)
    }
    language = F.expr(
        "CASE WHEN doc_id < 600 THEN 'common' WHEN doc_id < 640 THEN 'rich' ELSE 'plain' END"
    )
    docs = documents(spark, texts).withColumn("lang", language)
    verdicts = score_quality(docs, docs.select("doc_id"), quantile=0.8).toPandas()
    verdicts = verdicts.set_index("doc_id")

    held_out_ids = tuples(docs.where("pmod(xxhash64(text), 5) = 0"), "doc_id")
    held_out = verdicts.loc[[doc_id for (doc_id,) in held_out_ids]]
    plain_quantile, pooled_quantile, rich_quantile = (
        sorted(group.perplexity)[math.ceil(0.8 * len(group)) - 1]
        for group in (
            held_out.query("lang == 'plain'"),
            held_out,
            held_out.query("lang == 'rich'"),
        )
    )
    assert plain_quantile < pooled_quantile < rich_quantile
    assert rich_quantile <= verdicts.threshold[600] < rich_quantile * 1.001
    assert pooled_quantile <= verdicts.threshold[640] < pooled_quantile * 1.001


def test_rejects_only_empty_documents_when_trusted_set_is_empty(spark):
    docs = documents(spark, {1: "any words", 2: ""}).withColumn("lang", F.lit("en"))
    empty_ids = spark.range(0).toDF("doc_id")
    verdicts = tuples(score_quality(docs, empty_ids), "doc_id", "threshold", "accepted")
    assert verdicts == [(1, None, True), (2, None, False)]
    assert tuples(score_quality(docs.limit(0), empty_ids)) == []
