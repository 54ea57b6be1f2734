"""Tests for the built-in queries and the corpus pipeline on a realistic corpus."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakesounder.llm import queries
from lakesounder.scaling.scratch import stage
from tests.llm import brute_force
from tests.llm.corpora import create_df, edge_case_documents


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read_column_by_id(folder, table, column):
    return dict(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_repeated_passages(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = read_column_by_id(folder, "documents", "text")
    expected = {
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force.remove_repeated_spans(
            texts.items(), 200
        )
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, folder).collect())) == expected
    )


def test_near_duplicates_match_reference_sql(spark, folder):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = conn.execute(queries.NEAR_DUPLICATES_SQL).fetchall()
    assert sorted(
        map(tuple, queries.near_duplicates(spark, folder).collect())
    ) == sorted(expected)


def test_near_duplicates_count_links_per_document(spark, tmp_path):
    first, middle, last = (
        " ".join(f"w{i}" for i in range(start, start + 44)) for start in (0, 4, 8)
    )
    documents = enumerate([first, first, middle, last, "nothing like the others", None])
    create_df(spark, documents).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.near_duplicates(spark, str(tmp_path)).collect())
    assert [(row.component_id, row.n_links) for row in rows] == [
        (0, 2),
        (0, 2),
        (0, 3),
        (0, 1),
        (4, 0),
        (5, 0),
    ]


def test_secret_scan(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    rows = queries.secret_scan(spark, folder).collect()
    assert len(rows) == len(texts) and sum(row.n_live for row in rows) > 0
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_strict_secrets(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()) and set(
            spans
        ) <= set(row.spans.split(","))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_toxicity_on_held_out_labels(spark, folder):
    labels = read_column_by_id(folder, "labels", "toxic")
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        >= 0.95
    )


def test_url_verdicts(spark, folder):
    rows = queries.url_verdicts(spark, folder).collect()
    assert len(rows) == pq.read_metadata(f"{folder}/pages.parquet").num_rows
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}


def test_quality_verdicts(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_verdicts(spark, folder).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        i: brute_force.quality_counts(text) for i, text in texts.items()
    }
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rows
                if row.doc_id in labels and not row.base_failed
            ]
        )
        >= 0.98
    )


def test_embedding_neighbours(spark, folder):
    vectors = np.array(
        pq.read_table(f"{folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    rows = queries.embedding_neighbours(spark, folder).collect()
    assert {row.query_id for row in rows} == set(range(0, len(vectors), 20))
    assert brute_force.compute_recall(rows, vectors, 20) >= 0.9


def test_packed_sequences(spark, folder, ids_of):
    token_ids = {
        doc_id: ids_of(text)
        for doc_id, text in read_column_by_id(folder, "documents", "text").items()
    }
    chunks = queries.packed_sequences(spark, folder).collect()
    assert all(
        chunk.ids_crc32 == crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    n_tokens = sum(chunk.length for chunk in chunks)
    capacity = sum({c.sequence_id: c.tier for c in chunks}.values())
    assert n_tokens == sum(map(len, token_ids.values())) and capacity - n_tokens < 4096


def test_language_mix(spark, folder):
    languages = read_column_by_id(folder, "documents", "lang")
    rows = queries.language_mix(spark, folder).collect()
    assert np.mean([row.domain == languages[row.doc_id] for row in rows]) >= 0.95
    target_weights = queries.LANGUAGE_WEIGHTS
    token_counts = {
        lang: sum(row.rate * row.n_tokens * row[f"p_{lang}"] for row in rows)
        for lang in target_weights
    }
    shares = {
        lang: count / sum(token_counts.values()) for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(target_weights, abs=0.001)


def test_token_export(spark, folder, ids_of):
    token_ids = {
        doc_id: ids_of(text)
        for doc_id, text in sorted(
            read_column_by_id(folder, "documents", "text").items()
        )
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(ids))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]
    assert sorted(map(tuple, queries.token_export(spark, folder).collect())) == expected


def run_pipeline_stages(spark, docs_df, folder):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        assert not results or docs_df.columns == results["toxicity"].columns
        docs_df = results[name] = stage(transform(spark, docs_df, folder))
    return {name: df.collect() for name, df in results.items()}


def test_pipeline_applies_every_stage(spark, folder, ids_of):
    edge_rows = [
        (doc_id, text, None, None, None) for doc_id, text in edge_case_documents()
    ]
    corpus_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]
    docs_df = create_df(
        spark,
        corpus_rows + edge_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    outputs = run_pipeline_stages(spark, docs_df, folder)
    doc_ids = {name: {row.doc_id for row in rows} for name, rows in outputs.items()}

    labels = read_column_by_id(folder, "labels", "toxic")
    assert (
        np.mean(
            [
                (doc_id in doc_ids["toxicity"]) != is_toxic
                for doc_id, is_toxic in labels.items()
            ]
        )
        >= 0.95
    )
    clusters = brute_force.near_duplicate_clusters(
        [(row.doc_id, row.text) for row in outputs["toxicity"]]
    )
    assert (
        doc_ids["near_duplicates"]
        == {component for _, _, component in clusters}
        < doc_ids["toxicity"]
    )
    assert len(outputs["secrets"]) == len(outputs["near_duplicates"])
    assert not any(
        brute_force.find_strict_secrets(row.text) for row in outputs["secrets"]
    )
    redacted = set(outputs["secrets"]) - set(outputs["near_duplicates"])
    assert redacted and all(
        "[REDACTED]" in row.text and row.n_chars == len(row.text) for row in redacted
    )
    assert len(set(outputs["mixing"])) == len(outputs["mixing"]) and set(
        outputs["mixing"]
    ) < set(outputs["secrets"])
    assert sum(chunk.length for chunk in outputs["packing"]) == sum(
        len(ids_of(row.text)) for row in outputs["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for table in "documents", "labels":
        pq.write_table(
            pq.read_schema(f"{folder}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
