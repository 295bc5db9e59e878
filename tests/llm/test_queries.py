"""End-to-end tests for the queries and the corpus pipeline on Parquet dataset directories."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from basketry.llm import queries
from basketry.sources.scratch import materialize
from tests.expected import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    components,
    perturb_text,
    make_low_quality_text,
    lowered,
    make_prose,
    windows,
    words,
)

TABLES = ("documents", "labels", "pages")
REFERENCE_SQL = {
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
}
JOBS = (
    corpus_pipeline.run,
    *REFERENCE_SQL,
    queries.repeated_passages,
    queries.token_counts,
    queries.source_mix,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.token_round_trips,
    queries.language_predictions,
)


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def copy_of(folder, tmp_path_factory):
    """Return a function that copies the sample tables to a new directory, transforming or dropping each row."""

    def write_copy(transform) -> str:
        output_dir = tmp_path_factory.mktemp("corpus")
        for name in TABLES:
            table = pq.read_table(f"{folder}/{name}.parquet")
            transformed_rows = list(filter(None, map(transform, table.to_pylist())))
            pq.write_table(
                pa.Table.from_pylist(transformed_rows, table.schema),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    return write_copy


@pytest.fixture(scope="module")
def results(spark, folder) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(JOBS, pool.map(lambda job: job(spark, folder), JOBS)))


def assign_fold(row: dict, num_folds: int) -> int:
    return crc32(str(row.get("doc_id")).encode()) % num_folds


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_query_matches_reference_sql(results, folder, job):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[job])
        assert (results[job].columns, rows(results[job])) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_no_duplicate_passages_over_50_words_remain(results, documents):
    def count_duplicate_passages(texts) -> int:
        return sum(
            n > 1
            for n in Counter(
                window for text in texts for window in windows(text.split(" "), 51)
            ).values()
        )

    assert count_duplicate_passages(row["text"] for row in documents) > 0
    assert (
        count_duplicate_passages(
            text for (text,) in rows(results[queries.repeated_passages], "text")
        )
        == 0
    )


def test_tokens_match_reference_tokenizer(results, documents, tokenizer):
    expected_counts, expected_digests = [], []
    for row in documents:
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        text_bytes = row["text"].encode()
        expected_counts.append(
            (row["doc_id"], len(text_bytes), len(ids), len(ids) > 1024)
        )
        serialized_ids = ",".join(map(str, ids)).encode()
        expected_digests.append(
            (
                row["doc_id"],
                len(ids),
                sha256(serialized_ids).hexdigest(),
                sha256(text_bytes).hexdigest(),
            )
        )
    assert rows(results[queries.token_counts]) == expected_counts
    assert rows(results[queries.token_round_trips]) == expected_digests


def test_source_mix_meets_targets_within_tolerance(results):
    sources = rows(
        results[queries.source_mix]
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert sum(row[2] for row in sources) == pytest.approx(
        1.5 * sum(row[1] for row in sources)
    )
    assert all(
        sampled_size == pytest.approx(target, rel=1e-3) and sampled_size <= 2 * size
        for _, size, target, sampled_size in sources
    )


def test_quality_predictions_are_accurate_without_label_leakage(
    spark, results, folder, copy_of
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    scores = rows(results[queries.quality_scores])
    assert (
        np.mean(
            [
                prediction == labels[n]
                for n, held_out, _, prediction in scores
                if held_out and n in labels
            ]
        )
        > 0.97
    )
    masked_dir = copy_of(
        lambda row: row
        | {"lang": None, "source": None}
        | ({"quality": 0} if assign_fold(row, 3) == 1 else {})
    )
    assert rows(queries.quality_scores(spark, masked_dir)) == scores

    verdicts = rows(
        results[queries.quality_verdicts].filter("NOT base_failed"), "doc_id", "kept"
    )
    assert np.mean([kept == labels[n] for n, kept in verdicts if n in labels]) > 0.99


def test_language_predictions_are_accurate_without_label_leakage(
    spark, results, documents, copy_of
):
    predictions = rows(results[queries.language_predictions])
    assert [row[1] for row in predictions] == [
        assign_fold(row, 5) == 0 for row in documents
    ]
    assert (
        np.mean(
            [
                prediction[2] == row["lang"]
                for prediction, row in zip(predictions, documents)
                if prediction[1]
            ]
        )
        > 0.98
    )
    masked_dir = copy_of(
        lambda row: {**row, "lang": "xx"} if assign_fold(row, 5) == 0 else row
    )
    assert [
        row[:3] for row in rows(queries.language_predictions(spark, masked_dir))
    ] == [row[:3] for row in predictions]


def test_pipeline_mixes_only_documents_that_pass_all_filters(results, documents):
    passed_ids = {
        n for (n,) in rows(results[queries.quality_verdicts].filter("kept"), "doc_id")
    }
    max_id_by_text = {
        lowered(row["text"]): row["doc_id"]
        for row in documents
        if row["doc_id"] in passed_ids
    }
    texts = {n: text for text, n in max_id_by_text.items()}
    deduplicated_ids = set(components(texts, percent=80).values())

    copies = Counter(n for (n,) in rows(results[corpus_pipeline.run], "doc_id"))
    assert set(copies) <= deduplicated_ids and set(copies.values()) == {1, 2}
    sampled_size = sum(len(words(texts[n])) for n in copies.elements())
    assert sampled_size == pytest.approx(
        1.5 * sum(len(words(texts[n])) for n in deduplicated_ids), rel=1e-3
    )


def test_each_pipeline_stage_handles_edge_case_rows(spark, corpus, folder, tokenizer):
    clean_rows = [
        (n, make_prose(n, 100 + n), None, [None, "a"][n % 2]) for n in range(40)
    ]
    extra_rows = [
        clean_rows[2],
        (50, clean_rows[0][1].replace("a", "A", 1)),
        (51, perturb_text(clean_rows[39][1], 0, 1)),
        (None, make_prose(99, 80)),
    ]
    docs = corpus(
        [
            *clean_rows,
            *extra_rows,
            *enumerate(
                [*EDGE_CASE_TEXTS, *(make_low_quality_text(n, 90) for n in range(8))],
                100,
            ),
        ]
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus([]).columns
        docs = materialize(stage(spark, docs, folder), "stage")
        ids_by_stage.append([n for (n,) in rows(docs, "doc_id")])

    assert ids_by_stage[0] == [None, *sorted([*range(40), 2]), 50, 51]
    assert ids_by_stage[1] == [None, *range(1, 40), 50, 51]
    assert ids_by_stage[2] == [None, *range(1, 40), 50]
    assert (
        set(ids_by_stage[3]) <= set(ids_by_stage[2])
        and len(ids_by_stage[3]) > len(ids_by_stage[2])
        and ids_by_stage[4] == ids_by_stage[3]
    )
    texts = {row[0]: row[1] for row in clean_rows + extra_rows}
    assert all(
        tokenizer.decode(ids) == texts[n]
        for n, ids in rows(docs, "doc_id", "token_ids")
    )


def test_empty_input_returns_empty_results_with_same_schema(spark, results, copy_of):
    empty_tables_dir = copy_of(lambda row: None)

    def run_job(job) -> tuple:
        result_df = job(spark, empty_tables_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run_job, JOBS)) == [
            (results[job].dtypes, []) for job in JOBS
        ]
