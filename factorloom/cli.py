"""Command-line interface: ``python -m factorloom COMMAND``."""

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from factorloom.errors import FactorloomError, InvalidSetting
from factorloom.params import (
    ENVIRONMENT_NAMES,
    QUICK_FIT_PARAMS,
    AlsParams,
    resolve_params,
)
from factorloom.plans.maintenance.erasure import erase_users
from factorloom.plans.maintenance.rollback import roll_back
from factorloom.plans.training.publishing import train
from factorloom.plans.training.retraining import Retrainer, catch_up
from factorloom.plans.training.tuning import parameter_grid
from factorloom.registry import get_all_jobs, get_job_summary
from factorloom.session import get_or_create_session
from factorloom.sources import database
from factorloom.sources.backends import BACKENDS, open_store
from factorloom.sources.database import DatabaseSettings, RatingsDatabase
from factorloom.sources.document_store import LOCAL_MONGODB
from factorloom.sources.landing import Landing
from factorloom.sources.model_store import ModelStore
from factorloom.sources.ratings_log import RatingsLog
from factorloom.sources.table_store import TableStore
from factorloom.sources.tables import RATING_FEED_SCHEMA, read_ratings
from factorloom.streaming.consumer import POLL_SECONDS
from factorloom.streaming.service import RetrainingService, serve_database

log = logging.getLogger(__name__)

TUNING_ENV_VAR = "DISABLE_FAST_TRAIN"
MONGO_URI_ENV_VAR = "MONGO_URI"
_FALSE_VALUES = ("0", "false", "no", "off")
_GRID_PARAMS = ("ranks", "lambdas", "iterations")

Environ = Mapping[str, str]


def main(argv: Sequence[str] | None = None, environ: Environ = os.environ) -> int:
    """Run a command and return its exit code: 2 for invalid settings, 1 for a failed job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        if "mongo_uri" in args:
            args.mongo_uri = environ.get(MONGO_URI_ENV_VAR) or args.mongo_uri
        if "rank" in args:
            args.params, args.grid = resolve_params(
                vars(args), environ
            ), _build_param_grid(args)
            if tuning_flag := environ.get(TUNING_ENV_VAR):
                args.tune = tuning_flag.lower() not in _FALSE_VALUES
        args.action(args, environ)
    except FactorloomError as error:
        log.error("%s", error)
        return 2 if isinstance(error, InvalidSetting) else 1
    return 0


def _train(args: argparse.Namespace, environ: Environ) -> None:
    """Train on all ratings in a Parquet directory or database and publish a new model version."""
    spark = get_or_create_session("train")
    tuning = {"tune": args.tune, "grid": args.grid}
    if args.ratings:
        train(
            read_ratings(spark, args.ratings),
            _open_model_store(spark, args),
            args.params,
            **tuning,
        )
    else:
        with _open_database(spark, args, environ).snapshot() as ratings_df:
            train(ratings_df, _open_model_store(spark, args), args.params, **tuning)


def _catch_up(args: argparse.Namespace, environ: Environ) -> None:
    """Retrain once if the feed has ratings newer than the watermark, then exit."""
    spark = get_or_create_session("catch-up")
    feed_df = read_ratings(spark, args.feed)
    catch_up(_build_retrainer(spark, args), read_ratings(spark, args.ratings), feed_df)


def _serve(args: argparse.Namespace, environ: Environ) -> None:
    """Train, then stream from a landing directory and retrain on each batch of newer ratings."""
    spark = get_or_create_session("serve")
    service = RetrainingService(_build_retrainer(spark, args))
    service.start_from(read_ratings(spark, args.ratings))
    feed = Landing(spark, args.feed, RATING_FEED_SCHEMA).stream()
    if args.until_idle:
        service.drain(feed)
    else:
        service.serve(feed, args.poll_seconds)


def _serve_database(args: argparse.Namespace, environ: Environ) -> None:
    """Train, then poll a database and retrain whenever it has newer ratings."""
    spark = get_or_create_session("serve-database")
    wait_kwargs = {"wait": lambda _: True} if args.until_idle else {}
    source = _open_database(spark, args, environ)
    serve_database(
        source, _build_retrainer(spark, args), args.poll_seconds, **wait_kwargs
    )


def _roll_back(args: argparse.Namespace, environ: Environ) -> None:
    """Withdraw the active model version and republish the previous servable version."""
    roll_back(_open_model_store(get_or_create_session("roll-back"), args), args.version)


def _forget_users(args: argparse.Namespace, environ: Environ) -> None:
    """Erase users from the ratings log and table store, and exclude them from future runs."""
    spark = get_or_create_session("forget")
    requests_df = spark.read.parquet(args.requests)
    erase_users(RatingsLog(spark, args.log), TableStore(spark, args.store), requests_df)


def _compact(args: argparse.Namespace, environ: Environ) -> None:
    """Compact a ratings log into fewer files, preserving all rows and watermarks."""
    RatingsLog(get_or_create_session("compact"), args.log).compact()


def _run_job(args: argparse.Namespace, environ: Environ) -> None:
    """Run a registered job on a data directory and show or save its result."""
    job_func = get_all_jobs().get(args.job)
    if job_func is None:
        raise InvalidSetting(
            f"there is no job {args.job!r}; the command 'jobs' lists them"
        )
    if args.output and "output" not in inspect.signature(job_func).parameters:
        raise InvalidSetting(
            f"{args.job} keeps no tables; use --result to save what it returns"
        )
    output_kwargs = {"output": args.output} if args.output else {}
    result_df = job_func(get_or_create_session(args.job), args.data, **output_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=False)


def _list_jobs(args: argparse.Namespace, environ: Environ) -> None:
    """List the registered jobs."""
    for name, job_func in get_all_jobs().items():
        print(f"{name:31} {get_job_summary(job_func)}")


def _build_param_grid(args: argparse.Namespace) -> list[AlsParams] | None:
    """Build a grid from the ``--tune-*`` options, defaulting unset ones; None if all are unset."""
    raw_values = {param: getattr(args, f"tune_{param}") for param in _GRID_PARAMS}
    grid_values = {
        param: text.split(",") for param, text in raw_values.items() if text is not None
    }
    return parameter_grid(**grid_values) if grid_values else None


def _open_model_store(spark: SparkSession, args: argparse.Namespace) -> ModelStore:
    options = {"uri": args.mongo_uri} if args.backend == "mongodb" else {}
    return open_store(spark, args.store, args.backend, **options)


def _build_retrainer(spark: SparkSession, args: argparse.Namespace) -> Retrainer:
    ratings_log = RatingsLog(spark, args.log)
    store = _open_model_store(spark, args)
    return Retrainer(ratings_log, store, args.params, tune=args.tune, grid=args.grid)


def _open_database(
    spark: SparkSession, args: argparse.Namespace, environ: Environ
) -> RatingsDatabase:
    return RatingsDatabase(spark, DatabaseSettings.resolve(vars(args), environ))


def _build_parser() -> argparse.ArgumentParser:
    store_opts = argparse.ArgumentParser(add_help=False)
    store_opts.add_argument("--store", required=True, help="where models are published")
    store_opts.add_argument("--backend", choices=sorted(BACKENDS), default="tables")
    help_text = f"for the mongodb backend; ${MONGO_URI_ENV_VAR} takes precedence"
    store_opts.add_argument("--mongo-uri", default=LOCAL_MONGODB, help=help_text)

    model_opts = argparse.ArgumentParser(add_help=False, parents=[store_opts])
    for field, env_var in ENVIRONMENT_NAMES.items():
        help_text = (
            f"default {getattr(QUICK_FIT_PARAMS, field)}; ${env_var} takes precedence"
        )
        model_opts.add_argument(
            f"--{field.removeprefix('reg_')}", dest=field, help=help_text
        )
    help_text = (
        f"search for the best rank and lambda; ${TUNING_ENV_VAR} takes precedence"
    )
    model_opts.add_argument("--tune", action="store_true", help=help_text)
    for param in _GRID_PARAMS:
        model_opts.add_argument(
            f"--tune-{param}", help=f"search among these {param}, such as 2,4"
        )

    db_opts = argparse.ArgumentParser(add_help=False)
    for field, env_var in database.ENVIRONMENT_NAMES.items():
        db_opts.add_argument(
            f"--{field}", help=f"of the database; ${env_var} takes precedence"
        )

    log_opts = argparse.ArgumentParser(add_help=False)
    log_opts.add_argument(
        "--log", required=True, help="where the ratings taken are kept"
    )

    file_opts = argparse.ArgumentParser(add_help=False)
    file_opts.add_argument(
        "--ratings", required=True, help="Parquet ratings to start from"
    )
    file_opts.add_argument("--feed", required=True, help="folder of later ratings")

    poll_opts = argparse.ArgumentParser(add_help=False)
    poll_opts.add_argument(
        "--poll-seconds", type=float, default=POLL_SECONDS, help="default %(default)s"
    )
    poll_opts.add_argument(
        "--until-idle", action="store_true", help="exit once nothing is new"
    )

    parser = argparse.ArgumentParser(prog="factorloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = get_job_summary(action)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    train_parser = add_command("train", _train, model_opts, db_opts)
    train_parser.add_argument(
        "--ratings", help="Parquet ratings; without it the database is read"
    )
    add_command("catch-up", _catch_up, model_opts, log_opts, file_opts)
    add_command("serve", _serve, model_opts, log_opts, file_opts, poll_opts)
    add_command(
        "serve-database", _serve_database, model_opts, log_opts, db_opts, poll_opts
    )
    add_command("roll-back", _roll_back, store_opts).add_argument("version", type=int)
    forget_parser = add_command("forget", _forget_users, log_opts)
    forget_parser.add_argument(
        "--store", required=True, help="where models are published"
    )
    forget_parser.add_argument(
        "--requests", required=True, help="Parquet rows with a user_id"
    )
    add_command("compact", _compact, log_opts)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="where a job that keeps tables writes them"
    )
    run_parser.add_argument("--result", help="new folder for the result, as Parquet")
    add_command("jobs", _list_jobs)
    return parser
