"""Tests for the built-in queries and the corpus pipeline on supplied, edge-case and empty tables."""

import hashlib
import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

import corpus_pipeline
from holdfast.llm import queries, warc
from holdfast.llm.runtime import Workspace, map_partitions
from holdfast.sources.scratch import shared_folder
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import PAGE_SCHEMA, generate_text, table
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, reference_token_ids
from tests.llm.test_toxicity import DOCUMENTS, MARKS
from tests.llm.test_url_filter import CASES
from tests.llm.test_warc import digest

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
BENCHMARK_ITEM = generate_text("benchmark item", 30)
INJECTED_DOCUMENTS = [
    (5_000, generate_text("original", 200)),
    (5_001, generate_text("original", 203)),
    (5_002, f"{generate_text('leak', 50)} {BENCHMARK_ITEM}"),
]
ROWS = [
    (*row, ["a", "b", None][n % 3])
    for n, row in enumerate(
        DOCUMENTS[:300] + INJECTED_DOCUMENTS + corpora.edge_case_documents()
    )
]


def write_corpus(spark, folder: Path, filled: bool) -> Path:
    tables = {
        "documents": (DOCUMENT_SCHEMA, ROWS),
        "labels": (
            "doc_id long, quality int, toxic int",
            [(labels[0], 1, labels[-1]) for labels in MARKS[:300]],
        ),
        "benchmark": ("item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)]),
        "pages": (
            PAGE_SCHEMA,
            [(n % 9 or None, case[0], case[1] or None) for n, case in enumerate(CASES)]
            * 2,
        ),
    }
    for name, (schema, rows) in tables.items():
        table(spark, rows * filled, schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return folder


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> Path:
    return write_corpus(spark, tmp_path_factory.mktemp("odd corpus"), filled=True)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> Path:
    return write_corpus(spark, tmp_path_factory.mktemp("empty corpus"), filled=False)


def read_input_rows(folder: Path, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(folder / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("tables", ["supplied_tables", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.url_verdicts])
def test_queries_match_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(
        query(spark, str(folder)),
        getattr(queries, f"{query.__name__.upper()}_SQL"),
        folder,
    )


def test_text_queries_match_python_reference(spark, small_tables):
    rows = read_input_rows(small_tables, "documents", "doc_id", "text")
    folder = str(small_tables)
    assert_same_rows(
        queries.near_duplicate_classes(spark, folder), brute_force_clusters(rows)
    )

    removals = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned in brute_force_suffix_dedup(rows)
    ]
    assert_same_rows(queries.repeated_passage_removal(spark, folder), removals)

    counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(BYTE_BPE, text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, folder), [(*row, row[-1] > 1024) for row in counts]
    )

    items = [
        re.sub(r"\W+", "", text.casefold())
        for (text,) in read_input_rows(small_tables, "benchmark", "text")
    ]
    contamination_flags = [
        (n, any(item in re.sub(r"\W+", "", text.casefold()) for item in items))
        for n, text in rows
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, folder).select("doc_id", "contaminated"),
        contamination_flags,
    )


def test_distinct_pages_produce_only_response_records(spark, small_tables):
    pages = read_input_rows(small_tables, "pages", "page_id", "html")
    expected = [
        (page_id, len(html.encode()), digest(html), "response", None)
        for page_id, html in pages
    ]
    assert_same_rows(queries.warc_revisits(spark, str(small_tables)), expected)


def test_pipeline_stages_transform_rows_and_preserve_columns(
    spark, odd_corpus, tmp_path
):
    docs = corpora.with_clashing_columns(table(spark, ROWS, DOCUMENT_SCHEMA))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(odd_corpus)).write.parquet(str(tmp_path / name))
        results.append(docs := spark.read.parquet(str(tmp_path / name)))
    non_toxic, deduplicated, decontaminated, mixed = map(
        corpora.without_clashing_columns, results[:-1]
    )

    toxic_ids = {labels[0] for labels in MARKS if labels[-1]}
    assert_same_rows(non_toxic, [row for row in ROWS if row[0] not in toxic_ids])
    texts = [row[:2] for row in non_toxic]
    representatives = [
        row
        for row, assignment in zip(texts, brute_force_clusters(texts))
        if assignment[-1]
    ]
    assert_same_rows([row[:2] for row in deduplicated], representatives)
    assert (
        INJECTED_DOCUMENTS[0] in representatives
        and INJECTED_DOCUMENTS[1] not in representatives
    )
    assert_same_rows(decontaminated, [row for row in deduplicated if row[0] != 5_002])
    assert (
        set(mixed) <= set(decontaminated)
        and 1 < max(map(mixed.count, decontaminated)) <= 3
    )
    token_counts = [
        (doc_id, len(reference_token_ids(WORD_BPE, text)) + 1)
        for doc_id, text, _ in mixed
    ]
    assert_same_rows(results[-1].select("doc_id", "n_tokens"), token_counts)


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    tokens = corpus_pipeline.run(spark, str(empty_corpus))
    assert (
        tokens.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and tokens.count() == 0
    )


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    write_pages = warc._write_pages

    def write_then_fail_once(*args):
        yield from write_pages(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    pages = table(
        spark,
        [(n, f"http://a.example/{n}", f"page {n}") for n in range(20)],
        PAGE_SCHEMA,
    )
    flaky_writer = partial(
        write_then_fail_once, f"file:{tmp_path}", "2025-03-01T00:00:00Z"
    )
    payloads = pages.select(
        "page_id", "url", col("html").cast("binary").alias("payload")
    )
    written = map_partitions(payloads, flaky_writer, warc.HEADERS_SCHEMA).collect()
    assert len(written) == 20
    assert_same_rows(warc.read_headers(spark, str(tmp_path)), written)


def test_readme_example_runs(spark, small_tables, tmp_path, capsys):
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": small_tables, "output": tmp_path})
    assert "n_tokens" in capsys.readouterr().out


def test_workspace_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with Workspace(spark, "short-lived") as workspace:
        assert workspace.store(spark.range(3)).count() == 3
        (folder,) = Path(shared_folder(spark)).glob("*short-lived*")
    assert not folder.exists()
