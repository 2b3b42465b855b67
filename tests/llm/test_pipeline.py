"""Test the corpus pipeline end to end, and its stages on edge-case and empty input."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelwise.llm.corpus import get_tokenizer_path
from reelwise.llm.jobs import BYTE_BPE_FILENAME
from reelwise.sources.literals import literal_table
from reelwise.sources.workspace import materialize
from tests.llm.corpora import edge_case_rows, documents, random_text, canonicalize_rows


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus with low-quality text, duplicates and a synthetic email address.

    Return its directory and the texts expected in the packed output.
    """
    rng = random.Random(1)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    clean = {doc_id: random_text(rng, rng.randrange(80, 400)) for doc_id in range(100)}
    low_quality = {
        100 + i: random_text(rng, 100).replace(" ", " | ") for i in range(40)
    }
    injected = {
        200: clean[0] + " ",
        201: clean[1],
        202: clean[2] + " kalo",
        3: clean[3] + " a@example.org",
    }
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *low_quality]
        if doc_id % 4
    ]
    literal_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    rows = (clean | low_quality | injected | {203: None}).items()
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    expected = clean | {200: injected[200], 3: clean[3] + " <EMAIL>"}
    del expected[0]
    return data_dir, expected


def test_packs_only_clean_deduplicated_masked_texts(spark, corpus):
    data_dir, expected = corpus
    ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILENAME)))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_and_handle_edge_case_and_empty_input(
    spark, corpus, name, stage
):
    rows = edge_case_rows()
    docs = documents(spark, rows)
    result = materialize(stage(spark, docs, corpus[0]))
    assert result.dtypes == docs.dtypes
    actual = [tuple(row) for row in result.select("doc_id", "text").collect()]
    if name == "quality":
        assert set(actual) <= {row for row in rows if (row[1] or "").strip()}
        assert [doc_id for doc_id, _ in actual].count(9006) == 2
    else:
        expected = {
            "exact_dedup": {row for row in rows if row[1]},
            "near_dedup": set(rows),
            "pii": [(doc_id, text or "") for doc_id, text in rows],
        }
        assert canonicalize_rows(actual) == canonicalize_rows(expected[name])
    assert stage(spark, documents(spark, []), corpus[0]).collect() == []
