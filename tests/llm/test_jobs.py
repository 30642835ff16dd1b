"""Job and pipeline tests on the sample corpus, against brute-force results and held-out labels."""

import subprocess
import sys
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import count, groupby

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from strongroom.llm import jobs, jobs_sql
from strongroom.llm.__main__ import main
from strongroom.llm.inputs import read_table
from strongroom.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    read_texts,
    make_dirty_docs,
)
from tests.support import assert_same_rows, data_dir, run_duckdb_sql, tuples

LOAD_WITHOUT_PACKAGE_SCRIPT = """
import pathlib, pickle, sys
from pyspark.core import broadcast
broadcast._from_id = int
sys.modules["strongroom"] = None
for path in pathlib.Path().iterdir():
    pickle.loads(path.read_bytes())
"""


@pytest.fixture(scope="module", autouse=True)
def tasks_need_no_installed_package(tmp_path_factory) -> Iterator[None]:
    """Capture all closures the jobs serialize and check that they unpickle without this package."""
    pickle_dir = tmp_path_factory.mktemp("shipped")
    dumps = cloudpickle.dumps
    counter = count()

    def dump_and_capture(*args, **kwargs) -> bytes:
        (pickle_dir / str(next(counter))).write_bytes(pickled := dumps(*args, **kwargs))
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle, "dumps", dump_and_capture)
        yield
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE_SCRIPT], cwd=pickle_dir, check=True
    )


@pytest.fixture(scope="module")
def sample() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> dict:
    return read_texts(sample)


def with_labels(df, input_dir: str) -> pd.DataFrame:
    return df.toPandas().merge(pd.read_parquet(f"{input_dir}/labels.parquet"))


def test_exact_copies_cli_matches_reference(spark, sample, texts, tmp_path):
    main(["exact_copies", sample, str(tmp_path / "result")])
    actual = spark.read.parquet(str(tmp_path / "result"))
    assert tuples(actual) == brute_force.exact_copies(texts)
    assert_same_rows(actual, run_duckdb_sql(sample, jobs_sql.EXACT_COPIES))


def test_boilerplate_lines_matches_reference_without_python_udfs(spark, sample, texts):
    actual = jobs.boilerplate_lines(spark, sample)
    expected = brute_force.remove_frequent_lines(texts)
    assert tuples(actual) == [
        (*fields, digest(cleaned_text)) for *fields, cleaned_text in expected
    ]
    assert_same_rows(actual, run_duckdb_sql(sample, jobs_sql.BOILERPLATE_LINES))
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_repeated_substrings_recovers_from_lost_shuffle_files(spark, sample, texts):
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(jobs.repeated_substrings, spark, sample)
        for _ in range(20):
            wait([future], timeout=0.3)
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
    assert tuples(future.result()) == brute_force.without_repeated_strings(texts)


def test_near_copies_matches_reference(spark, sample, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    expected = sorted(
        (n, f"{fingerprints[n]:016x}", min_id)
        for n, min_id in brute_force.connected_components(fingerprints).items()
    )
    assert tuples(jobs.near_copies(spark, sample)) == expected


def test_benchmark_overlap_matches_reference(spark, sample, texts):
    expected = brute_force.benchmark_overlap(
        texts, read_texts(sample, "benchmark", "item_id")
    )
    actual = jobs.benchmark_overlap(spark, sample).toArrow()
    assert tuples(actual) == expected
    assert_same_rows(actual, run_duckdb_sql(sample, jobs_sql.BENCHMARK_OVERLAP))


def test_piece_round_trip(spark, sample, texts, library):
    encoded = {
        n: library.encode(text or "", add_bos=True, add_eos=True)
        for n, text in texts.items()
    }
    assert tuples(jobs.piece_round_trip(spark, sample)) == [
        (
            doc_id,
            len(ids),
            digest(np.array(ids, "<u4").tobytes()),
            digest(library.decode(ids)),
        )
        for doc_id, ids in sorted(encoded.items())
    ]


def test_page_texts_have_no_markup_or_script(spark, sample):
    actual = jobs.page_texts(spark, sample).toPandas()
    assert len(actual) == pq.read_metadata(f"{sample}/pages.parquet").num_rows
    assert actual.n_chars.median() > 200
    assert not actual.text.str.contains(r"</\w+>|&copy;|\{margin").any()


def test_chat_round_trip(spark, sample):
    conversations = read_table(spark, sample, "conversations")
    expected = []
    for conv_id, group in groupby(
        tuples(conversations, "conv_id", "turn", "role", "text"), lambda r: r[0]
    ):
        turns = [(role, text or "") for *_, role, text in group]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    assert [row[:5] for row in tuples(jobs.chat_round_trip(conversations))] == expected


def test_detects_toxicity_in_held_out_documents(spark):
    scores = with_labels(
        jobs.toxicity_scores(spark, data_dir("sf0.1")), data_dir("sf0.1")
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_quality_filter_accepts_high_quality_and_rejects_most_low_quality_docs(
    spark, sample
):
    verdicts = with_labels(jobs.quality_verdicts(spark, sample), sample)
    assert verdicts.accepted[verdicts.quality == 1].mean() > 0.98
    assert verdicts.accepted[verdicts.quality == 0].mean() < 0.3


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample, texts, library
):
    near_duplicates = {
        10**9 + n: brute_force.ascii_lower(texts[n]) for n in list(texts)[:5]
    }
    docs = make_dirty_docs(spark, texts | near_duplicates | EDGE_CASE_TEXTS)
    docs = docs.selectExpr("*", "CAST(NULL AS STRING) AS lang")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample))
        assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "lang"]
        stage_outputs.append(
            dict(tuples(docs.where("text IS NOT NULL"), "doc_id", "text"))
        )
    filtered, exact_deduped, near_deduped, decontaminated = stage_outputs
    assert (
        len(texts)
        > len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
        > len(texts) / 2
    )

    assert list(exact_deduped) == [
        row[0] for row in brute_force.exact_copies(filtered) if row[3]
    ]
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in exact_deduped.items()
    }
    assert set(near_deduped) == set(
        brute_force.connected_components(fingerprints).values()
    )
    overlap = brute_force.benchmark_overlap(
        near_deduped, read_texts(sample, "benchmark", "item_id")
    )
    assert list(decontaminated) == [row[0] for row in overlap if not row[-1]]
    encoded = dict(
        tuples(corpus_pipeline.STAGES[-1][1](spark, docs, sample), "doc_id", "ids")
    )
    assert encoded == {
        n: library.encode(t, add_bos=True, add_eos=True)
        for n, t in decontaminated.items()
    }


def test_pipeline_handles_empty_tables(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids") == []
