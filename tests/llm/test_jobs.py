"""End-to-end tests for the corpus jobs on the sample tables."""

import hashlib
import math
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from tallyfold.llm import jobs
from tallyfold.llm.__main__ import main
from tests.llm.corpus import brute_force_components
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_secret_scan import find_expected_spans
from tests.llm.test_simhash import distance, plain_simhash
from tests.support import read_table_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_token_round_trip(spark, sample_dir, texts, ids_of):
    token_ids = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert collect_sorted_tuples(jobs.token_round_trip(spark, sample_dir)) == sorted(
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(",".join(map(str, token_ids[doc_id]))),
            sha256(texts[doc_id]),
        )
        for doc_id in texts
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in labels
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_document_secrets(spark, sample_dir, texts):
    rows = jobs.document_secrets(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_expected_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(s[0] for s in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(span_strings))
        assert set(span_strings) <= set(row.spans.split(","))


def test_packing_is_within_one_sequence_of_lower_bound(
    spark, sample_dir, texts, ids_of
):
    token_ids = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts.items()
    }
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= math.ceil(total_tokens / 2048) + 1


def test_toxic_held_out_documents_score_higher(spark, sample_dir, texts):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = jobs.document_toxicity(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id in texts
    )
    clean_scores, toxic_scores = (
        [row.score for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert (
        mean(toxic > clean for toxic in toxic_scores for clean in clean_scores) >= 0.9
    )


def test_document_shards(spark, sample_dir, texts):
    rows = jobs.document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_nearest_embeddings(spark, sample_dir):
    vectors = dict(
        tuple(row.values())[:2] for row in read_table_rows(sample_dir, "embeddings")
    )
    expected = brute_force_neighbours(
        [vectors[n] for n in range(len(vectors))], range(0, len(vectors), 100)
    )
    actual = set(
        collect_sorted_tuples(
            jobs.nearest_embeddings(spark, sample_dir).select("query_id", "vec_id")
        )
    )
    assert len(actual) == len(expected)
    assert mean((row["query_id"], row["vec_id"]) in actual for row in expected) >= 0.9


def test_simhash_components(spark, sample_dir, texts):
    doc_ids, hex_fingerprints, components = zip(
        *collect_sorted_tuples(jobs.simhash_components(spark, sample_dir))
    )
    fingerprints = [plain_simhash(texts[doc_id]) for doc_id in doc_ids]
    assert list(hex_fingerprints) == [f"{value:016x}" for value in fingerprints]
    root_indices = brute_force_components(
        fingerprints, lambda a, b: distance(a, b) <= 2
    )
    assert list(components) == [doc_ids[index] for index in root_indices]


def test_cli_runs_job_and_saves_output(spark, sample_dir, tmp_path):
    main(["formatted_chats", sample_dir, "--save", str(tmp_path / "chats")])
    conv_ids = {row["conv_id"] for row in read_table_rows(sample_dir, "conversations")}
    assert spark.read.parquet(str(tmp_path / "chats")).count() == len(conv_ids)
