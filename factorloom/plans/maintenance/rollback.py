"""Roll back a bad model version without retraining."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from factorloom.errors import InvalidSetting
from factorloom.registry import job
from factorloom.sources.model_store import ModelStore, RollbackResult
from factorloom.sources.scratch import new_output_path
from factorloom.sources.store_tables import load_current_model
from factorloom.sources.table_store import open_or_copy_store
from factorloom.sources.tables import create_local_df

log = logging.getLogger(__name__)

_RESTORED_SCHEMA = (
    "model_id bigint, restored_model_id bigint, model_rank int, side string, id bigint,"
    " features array<double>"
)


def roll_back(store: ModelStore, version: int) -> RollbackResult | None:
    """Roll back the current ``version`` by republishing the latest servable version before it.

    A version is servable if it has valid user and item vectors and was never rolled back. If there
    is none, nothing is published and None is returned. Existing rows are never modified. The
    operation is idempotent: repeating a rollback returns the original result.
    """
    past_rollbacks = store.rollbacks()
    tables = store.tables()
    if version in past_rollbacks:
        store.hand_over()
        return past_rollbacks[version]
    version_ids = [
        row.id for row in tables.versions().orderBy(desc("entry_id")).collect()
    ]
    if version_ids[:1] != [version]:
        raise InvalidSetting(f"version {version} is not the one in service")
    for candidate in (
        tables.version(v) for v in version_ids[1:] if v not in past_rollbacks
    ):
        if not (candidate.items.frame.isEmpty() or candidate.users.frame.isEmpty()):
            rollback = RollbackResult(version, candidate.version, store.next_version())
            store.publish(candidate, rollback.published, rollback=rollback)
            log.info(
                "version %d is withdrawn in favour of %d", version, candidate.version
            )
            return rollback
    log.warning("no servable version can replace version %d", version)
    return None


@job
def model_rollback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll back the current version in a copy of the store and return the restored vectors."""
    store = open_or_copy_store(
        spark, data_dir, output or new_output_path(spark, "store")
    )
    current_version = load_current_model(spark, data_dir).version
    if current_version is None or not (rollback := roll_back(store, current_version)):
        return create_local_df(spark, [], _RESTORED_SCHEMA)
    model = store.tables().current()
    return model.by_side().selectExpr(
        f"{model.version}L AS model_id",
        f"{rollback.restored}L AS restored_model_id",
        f"{model.rank} AS model_rank",
        "side",
        "id",
        "features",
    )
