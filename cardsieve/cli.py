"""Profile card transactions, train fraud classifiers on them, and evaluate and monitor the results."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardsieve import defaults
from cardsieve.errors import CardsieveError, ConfigurationError
from cardsieve.models import scoring
from cardsieve.models.families import FAMILIES
from cardsieve.operators import correlation, distributions, schema
from cardsieve.operators.sampling import DEFAULT_RATIOS, SplitRatios
from cardsieve.plans import (
    evaluate,
    explore,
    model_folders,
    prepare,
    register,
    reproduce,
    search,
    uploads,
)
from cardsieve.queries.catalog import named_queries
from cardsieve.runtime import files
from cardsieve.runtime.session import session_builder
from cardsieve.runtime.skew import ensure_parallelism
from cardsieve.sources.model_store import ModelStore
from cardsieve.sources.run_log import RunLog
from cardsieve.sources.tables import (
    find_first_existing_path,
    read_csv_or_parquet,
    read_whole_files,
    write_table,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def run_inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report on any table's types, statistics, or both."""
    return explore.inspect_table(
        read_csv_or_parquet(spark, args.input, multi_line=args.multi_line), args.kind
    )


def run_missing(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a table's columns with gaps, and write which are missing together."""
    table = read_csv_or_parquet(spark, args.input, multi_line=args.multi_line)
    return explore.report_missing_values(table, args.output, args.kind)


def run_relations(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank a table's highly correlated columns, and write the data for a heat map and a pair plot."""
    table = read_csv_or_parquet(spark, args.input, multi_line=args.multi_line)
    return explore.report_relations(
        table, args.output, args.columns, args.threshold, args.plotted
    )


def run_prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Select, scale and split a raw table."""
    settings = prepare.PrepareSettings(
        features=args.features,
        label=args.label,
        key=args.key,
        ratios=SplitRatios(*args.ratios) if args.ratios else DEFAULT_RATIOS,
        seed=args.seed,
        file_format=args.format,
        fit_on_train=args.fit_on_train,
    )
    raw = prepare.read_raw(spark, args.input, settings, args.multi_line)
    if args.no_split:
        return prepare.preprocess(raw, args.output, settings)
    return prepare.prepare(raw, args.output, settings).counts


def run_search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search hyper-parameters on a prepared dataset and publish the best model. A rerun keeps finished trials."""
    settings = search.SearchSettings(
        args.trials, args.family, args.experiment, seed=args.seed
    )
    return search.search_and_publish(spark, args.input, args.output, settings)


def run_register(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a sidecar and a checkpoint alias for every model in a table of model files."""
    return register.register_models(read_csv_or_parquet(spark, args.input), args.output)


def run_folders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate every model in a table of model files on the table in its own folder."""
    store = ModelStore(spark, args.weights)
    return model_folders.evaluate_folders(
        read_csv_or_parquet(spark, args.input), store, args.output, args.registry
    )


def run_diagnose(spark: SparkSession, args: Arguments) -> DataFrame:
    """Hold past evaluations against the registered models, to find out why one did badly."""
    return register.diagnose_evaluations(
        read_csv_or_parquet(spark, args.input),
        read_csv_or_parquet(spark, args.files),
        args.registry,
    )


def run_score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a table with a published model's fraud probability and predicted class added to every row."""
    table = read_csv_or_parquet(spark, args.input, multi_line=args.multi_line)
    scored = scoring.score(
        ensure_parallelism(table), ModelStore(spark, args.model).load()
    ).drop("margin")
    return write_table(scored, f"{args.output}/scores")


def run_evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate a published model and write its report into a new folder."""
    log = RunLog.within(spark, args.output)
    return evaluate.evaluate_published(
        spark, args.input, args.output, log, args.dataset, args.table
    ).summary


def run_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate a published model on a stratified share of each CSV file in a folder."""
    found = read_whole_files(spark, find_first_existing_path(spark, [args.input]))
    inbox = found.select(
        expr("file_path AS upload_id"),
        lit(args.percent).alias("sample_percent"),
        "body",
    )
    return uploads.evaluate_published(inbox, ModelStore(spark, args.model), args.output)


def run_reproduce(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run every stage that is not up to date, as a parameter file describes them."""
    return reproduce.reproduce(spark, find_first_existing_path(spark, [args.input]))


def run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data folder."""
    query = named_queries()[args.name]
    if args.output and "output_dir" not in inspect.signature(query).parameters:
        raise ConfigurationError(
            f"{args.name} writes no files of its own; use --save to keep its result"
        )
    return (
        query(spark, args.input, args.output)
        if args.output
        else query(spark, args.input)
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Command, reads: str, writes: bool = True, csv: bool = False
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__.removeprefix("run_"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        own.add_argument("input", help=reads)
        if writes:
            own.add_argument("output", help="folder to write to")
        if csv:
            own.add_argument(
                "--multi-line",
                action="store_true",
                help="quoted CSV cells may hold line breaks",
            )
        own.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows of the result to print",
        )
        own.add_argument(
            "--save", metavar="PATH", help="new folder for the whole result, as Parquet"
        )
        own.add_argument(
            "--scratch",
            metavar="PATH",
            help="shared folder, where spark.checkpoint.dir names none",
        )
        return own

    table = "CSV or Parquet file or folder"
    own = command(run_inspect, table, writes=False, csv=True)
    own.add_argument("--kind", choices=explore.INSPECTIONS, default="comprehensive")

    own = command(run_missing, table, csv=True)
    own.add_argument(
        "--kind",
        choices=(schema.NUMERIC, schema.CATEGORICAL),
        help="look at these columns only",
    )

    own = command(run_relations, table, csv=True)
    own.add_argument("--columns", nargs="+", help="by default all numeric columns")
    own.add_argument(
        "--threshold",
        type=float,
        default=correlation.HIGH_CORRELATION,
        help="smallest |r| to report",
    )
    own.add_argument(
        "--plotted",
        type=int,
        default=distributions.MAX_PLOT_COLUMNS,
        help="columns in the pair plot",
    )

    own = command(run_prepare, table, csv=True)
    own.add_argument("--features", nargs="+", default=defaults.MODEL_FEATURES)
    own.add_argument("--label", default=defaults.LABEL)
    own.add_argument(
        "--key",
        nargs="*",
        default=(defaults.TXN_ID,),
        help="columns that identify a row",
    )
    own.add_argument("--ratios", nargs=3, type=float, metavar=("TRAIN", "VAL", "TEST"))
    own.add_argument("--seed", type=int, default=defaults.SEED)
    own.add_argument("--format", choices=("csv", "parquet"), default="csv")
    own.add_argument(
        "--fit-on-train",
        action="store_true",
        help="fit the scaler on the train split alone",
    )
    own.add_argument("--no-split", action="store_true", help="only select and scale")

    own = command(run_search, "folder written by prepare")
    own.add_argument("--trials", type=int, default=search.SearchSettings.n_trials)
    own.add_argument("--family", choices=FAMILIES, default=search.SearchSettings.family)
    own.add_argument("--experiment", default=search.SearchSettings.experiment)
    own.add_argument("--seed", type=int, default=defaults.SEED)

    command(run_register, "Parquet table of model files")

    own = command(run_folders, "Parquet table of model files")
    own.add_argument(
        "--weights", required=True, help="folder with the tables of stored checkpoints"
    )
    own.add_argument(
        "--registry",
        help="folder written by register, whose sidecars then take precedence",
    )

    own = command(run_diagnose, "Parquet table of metrics bundles", writes=False)
    own.add_argument(
        "--files", required=True, help="Parquet table of model files, for their studies"
    )
    own.add_argument("--registry", required=True, help="folder written by register")

    own = command(run_score, f"{table} with unscaled features", csv=True)
    own.add_argument("--model", required=True, help="folder of a published model")

    rows = command(
        run_evaluate, "folder of a published model"
    ).add_mutually_exclusive_group(required=True)
    rows.add_argument(
        "--dataset",
        help="folder written by prepare; its first of test, val and train is used",
    )
    rows.add_argument("--table", help="labelled table with unscaled features")

    own = command(run_uploads, "folder of CSV files with scaled features")
    own.add_argument("--model", required=True, help="folder of a published model")
    own.add_argument(
        "--percent",
        type=int,
        choices=range(1, 101),
        default=defaults.SAMPLE_PERCENT,
        metavar="1..100",
    )

    command(run_reproduce, "TOML or JSON parameter file", writes=False)

    own = command(run_query, "folder that holds the tables", writes=False)
    own.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of the queries below"
    )
    own.add_argument(
        "--output",
        help="folder for the files that the query writes; a stream resumes from it",
    )
    own.formatter_class = argparse.RawDescriptionHelpFormatter
    own.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the start of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    if args.scratch and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(args.scratch)
    try:
        if args.save and files.exists(spark, args.save):
            raise ConfigurationError(f"{args.save} exists already")
        result = args.run(spark, args)
    except CardsieveError as error:
        print(f"cardsieve: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=60)
    return 0
