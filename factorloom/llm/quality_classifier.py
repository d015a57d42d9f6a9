"""Score document quality with an additive model trained on labelled documents.

Texts are read once, for feature extraction. The model is fitted on a bounded sample of the labelled
rows, and its lookup tables (a few hundred kilobytes) are serialised with the scoring tasks.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, expr, xxhash64

from factorloom.functions.arrays import from_matrix, to_matrix
from factorloom.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from factorloom.llm.corpus import read_corpus, text_or_empty, use_small_batches
from factorloom.llm.text_features import FEATURES, text_features
from factorloom.sources.scratch import materialize, scratch_scope


def extract_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each row.

    Features depend only on the row's full text. Null text is treated as empty.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = from_matrix(text_features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        featurize_batches, f"doc_id {id_type}, features array<float>"
    )


def fit_classifier(
    features_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Join ``labels`` on ``doc_id`` and train on a hash-based sample of up to ``sample_rows`` rows.

    Labels other than 0 and 1 and rows with a null id are ignored. Rows are deduplicated, and
    multiple labels for one id are averaged. With no labels, the model always scores 0.5.
    """
    numeric_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    )
    targets = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    with scratch_scope(features_df.sparkSession):
        examples = materialize(features_df.distinct().join(targets, "doc_id"))
        # Prefilter so the final sort only processes slightly more than sample_rows rows.
        sample_fraction = (1.1 * sample_rows + 100) / max(1, examples.rows)
        sample_key = xxhash64("doc_id", "features") / 2.0**64 + 0.5
        sampled_df = (
            examples.frame.filter(sample_key <= sample_fraction)
            .orderBy(sample_key)
            .limit(sample_rows)
        )
        sample = sampled_df.select("features", "label").toArrow()
    features = to_matrix(sample["features"], len(FEATURES))
    return fit_additive_model(features, sample["label"].to_numpy(), boosting)


def classify(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``predicted`` (1 if score >= 0.5)."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(to_matrix(features, len(FEATURES))))

    scored_df = features_df.select("doc_id", score("features").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with a third of the documents held out, then score all documents."""
    is_held_out = expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")
    features_df = materialize(extract_features(read_corpus(spark, data_dir))).frame
    model = fit_classifier(
        features_df, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = classify(features_df, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
