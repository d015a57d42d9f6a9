"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return the ``documents`` schema. Every stage processes full texts, accepts nulls in any column,
drops extra columns, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factorloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus, with_text
from factorloom.llm.jaccard_join import drop_near_duplicates
from factorloom.llm.join_params import JoinParams
from factorloom.llm.mixing import mix
from factorloom.llm.quality_rules import filter_by_rules
from factorloom.llm.secret_scan import scan_secrets, mask_live_secrets
from factorloom.llm.sentence_pieces import PieceCodec, encode
from factorloom.session import get_or_create_session
from factorloom.sources.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Keep duplicates."""
    return filter_by_rules(docs.select(*DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Duplicate rows are reduced to one. Null and empty texts never match other documents.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), JoinParams(width=5, threshold=0.8)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that appear to be live, leaving widely copied examples unchanged.

    No rows are dropped, and null texts remain null.
    """
    scanned_df = scan_secrets(docs.select(*DOCUMENT_COLUMNS))
    return with_text(scanned_df, mask_live_secrets(col("text"), col("secrets")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source reaches its target share of words.

    Texts without words are dropped, null is a separate source, and duplicate rows count separately.
    """
    return with_text(mix(docs.select(*DOCUMENT_COLUMNS)), col("taken_text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids. Null and empty texts yield no tokens."""
    encoded_df = encode(docs.select(*DOCUMENT_COLUMNS), PieceCodec.load())
    return encoded_df.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor only reruns its own tasks. The stage's input and scratch tables are then
    deleted.
    """
    docs = read_corpus(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        with scratch_scope(spark) as results:
            previous_checkpoint, checkpoint = checkpoint, materialize(
                stage(spark, docs, sf_dir)
            )
            results.append(docs := checkpoint.frame)
        if previous_checkpoint:
            previous_checkpoint.release()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
