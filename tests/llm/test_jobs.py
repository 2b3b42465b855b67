"""Test job output on realistic tables against reference SQL and reference tokenizer libraries."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwise import cli
from reelwise.llm import jobs
from reelwise.llm.corpus import get_tokenizer_path
from tests.comparing import assert_matches_sql, to_rows, run_sql, get_reference_sql
from tests.llm.test_personal_data import reference_spans


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(to_rows(run_sql("SELECT doc_id, text FROM documents", sample_dir)))


@pytest.mark.parametrize(
    "name", [name for name, job in jobs.JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, larger_dir, name):
    assert_matches_sql(
        jobs.JOBS[name](spark, larger_dir),
        get_reference_sql(jobs.JOBS[name]),
        larger_dir,
    )


def test_pii_counts_match_reference_and_clean_documents_have_no_spans(
    spark, sample_dir, texts, out
):
    cli.main(["personal_data", sample_dir, "--save", out], jobs.JOBS)
    rows = spark.read.parquet(out).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        kinds = [span[0] for span in spans]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == (sum(map(str.isdigit, texts[row.doc_id])) > 2)


def test_sentencepiece_digests_match_reference(spark, sample_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(jobs.PIECE_BPE_FILENAME))
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert sorted(to_rows(jobs.sentence_pieces(spark, sample_dir))) == sorted(expected)


def test_packing_checksums_and_padding(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(jobs.BYTE_BPE_FILENAME)))
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = jobs.packing(spark, sample_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.98 * 1024 * len({chunk.sequence_id for chunk in chunks})
