from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from factorloom.llm.corpus import read_corpus
from factorloom.llm.sentence_pieces import PieceCodec, decode
from factorloom.sources.tables import create_local_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    write_data_dir,
    generate_prose,
    tokenize,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The token is a dummy value, not a real credential.
    with_secret = f"{generate_prose(2, 99)} token={sha256(b'2').hexdigest()}"
    texts = [
        generate_prose(1, 200),
        with_secret,
        apply_random_edits(generate_prose(1, 200), 1, 2),
        with_secret,
    ]
    texts += [None, "", "too short", "spam " * 80]
    docs_df = documents(spark, texts, sources=list("abababab")).selectExpr(
        "*", "1 AS n_tokens"
    )
    result_df = run(spark, write_data_dir(tmp_path, documents=docs_df.union(docs_df)))
    rows = decode(result_df, PieceCodec.load()).collect()
    assert Counter((row.doc_id, row.n_chars == len(row.decoded)) for row in rows) == {
        (0, True): 1,
        (1, True): 2,
    }
    decoded = {row.doc_id: row.decoded for row in rows}
    assert tokenize(decoded[0]) == tokenize(texts[0])[:100]
    assert decoded[1] == f"{generate_prose(2, 99)} [SECRET]"


def test_document_schema_is_preserved_between_stages(spark, small_dir, tmp_path):
    docs_df = source_df = read_corpus(spark, small_dir)
    counts = [docs_df.count()]
    for name, stage in STAGES:
        assert docs_df.dtypes == source_df.dtypes
        stage(spark, docs_df, small_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        counts.append(docs_df.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert counts[4] == counts[5] > 0


@pytest.mark.parametrize(
    ("stage", "n_rows"), list(zip(dict(STAGES).values(), [3, 4, 6, 3, 6]))
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, stage, n_rows):
    rows = [(1, generate_prose(1), "en", "web", 5)] * 2 + [
        (None, generate_prose(2, 100_000), None, "web", None)
    ]
    rows += [(2, "", "en", "", 0)] + [(None,) * 5] * 2
    conflicting_columns = dict.fromkeys(
        ["secrets", "new_text", "taken_text", "epoch", "token_ids"], lit(0)
    )
    result_df = stage(
        spark,
        create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(conflicting_columns),
        "unused",
    )
    assert len(result_df.collect()) == n_rows


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        run(spark, write_data_dir(tmp_path, documents=documents(spark, []))).collect()
        == []
    )
