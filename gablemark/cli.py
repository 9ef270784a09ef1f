"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gablemark.jobs import evaluate, ingest, prepare, reports, score, train, tune
from gablemark.models.price_model import PriceModel
from gablemark.models.scoring import predict_one
from gablemark.plans import discover_queries
from gablemark.session import build_session
from gablemark.settings import DEFAULTS, Settings
from gablemark.sources.files import write_table
from gablemark.sources.workspace import new_run_dir
from gablemark.streaming import listings, monitors
from gablemark.streaming.inputs import read_stream
from gablemark.streaming.refit import refit_ridge

log = logging.getLogger(__name__)


class Commands:
    """CLI subcommands, one per public method, with underscores in the name replaced by dashes.

    Parameters become positional arguments, or options if they have a default. Docstrings are used
    as help text.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.rules = settings.rules

    def run(self, sales: str, output: str) -> DataFrame:
        """Run the end-to-end pipeline on raw sales, saving and evaluating the best model."""
        output_dirs = (
            f"{output}/{name}" for name in ("processed", "models", "reports")
        )
        return train.train_from_raw_sales(
            self.spark, sales, *output_dirs, self.settings
        ).metrics

    def first_look(self, sales: str, output: str) -> DataFrame:
        """Profile raw sales: types, missing values, duplicates, rule violations and statistics."""
        return reports.first_look(self.spark, sales, output, self.rules)

    def explore(self, sales: str, output: str) -> DataFrame:
        """Write the tables used for exploratory charts of raw sales."""
        return reports.explore(self.spark, sales, output, self.settings)

    def prepare(
        self, sales: str, processed: str, export: str | None = None
    ) -> DataFrame:
        """Overwrite the processed table with cleaned sales and features; optionally export it."""
        processed_df = prepare.prepare(self.spark, sales, processed, self.settings)
        return write_table(processed_df, export) if export else processed_df

    def train(self, processed: str, models: str, output: str) -> DataFrame:
        """Compare the candidate models on the processed table and save the best."""
        return train.train_best_model(
            self.spark, processed, models, output, self.settings
        ).metrics

    def tune(self, processed: str, kind: str) -> DataFrame:
        """Run a cross-validated grid search for a linear, forest or boosting model."""
        return tune.tune(self.spark, processed, kind, self.settings)

    def evaluate(self, processed: str, model: str, output: str) -> DataFrame:
        """Evaluate a saved model on its holdout set."""
        return evaluate.evaluate_model(
            self.spark, processed, model, output, self.settings
        )

    def score(
        self, homes: str, model: str, output: str, file_format: str = "csv"
    ) -> str:
        """Predict prices for a table of homes with a saved model."""
        run_dir = new_run_dir(self.spark, "scoring", output)
        score.score_table(self.spark, homes, model, run_dir, file_format, self.rules)
        return f"{run_dir}/scored.{file_format}"

    def price(self, home_json: str, model: str) -> float:
        """Predict the price of a single home, given as a JSON object."""
        return predict_one(self.spark, self._model(model), json.loads(home_json))

    def validate_files(self, files: str) -> DataFrame:
        """Validate each input CSV file independently."""
        return ingest.validate_files(self.spark, files, self.rules)

    def ingest_files(self, files: str, output: str) -> DataFrame:
        """Load each valid input file into a sales table exactly once."""
        return ingest.ingest_files(self.spark, files, output, self.rules)

    def score_files(self, files: str, model: str, output: str) -> DataFrame:
        """Score input CSV files, parsing each with its own header."""
        run_dir = new_run_dir(self.spark, "scoring", output)
        return score.score_files(self.spark, files, self._model(model), run_dir)

    def stream_ingest(
        self, inbox: str, output: str, interval: str | None = None
    ) -> DataFrame:
        """Append each valid listing revision exactly once and quarantine invalid ones."""
        revisions = read_stream(self.spark, inbox, "listings")
        return listings.ingest_revisions(
            revisions, output, self.rules, interval
        ).result()

    def stream_score(
        self, inbox: str, model: str, output: str, interval: str | None = None
    ) -> DataFrame:
        """Score a stream of listing revisions."""
        revisions = read_stream(self.spark, inbox, "listings")
        return listings.score_revisions(
            revisions, self._model(model), output, interval
        ).result()

    def stream_prices(
        self, inbox: str, model: str, output: str, interval: str | None = None
    ) -> DataFrame:
        """Maintain a table of current listings and their predicted prices."""
        revisions = read_stream(self.spark, inbox, "listings")
        return listings.track_prices(
            revisions, self._model(model), output, interval
        ).result()

    def stream_review(
        self, inbox: str, model: str, output: str, interval: str | None = None
    ) -> DataFrame:
        """Maintain a review queue of listings priced far above or below their prediction."""
        revisions = read_stream(self.spark, inbox, "listings")
        return listings.track_review_queue(
            revisions, self._model(model), output, interval
        ).result()

    def stream_feeds(
        self, inbox: str, output: str, interval: str | None = None
    ) -> DataFrame:
        """Track monthly validation results for each listing feed."""
        revisions = read_stream(self.spark, inbox, "listings")
        return monitors.monitor_feeds(revisions, output, self.rules, interval).result()

    def stream_errors(
        self, inbox: str, output: str, interval: str | None = None
    ) -> DataFrame:
        """Track weekly error metrics per model and location from a stream of valuations."""
        valuations = read_stream(self.spark, inbox, "valuations")
        return monitors.monitor_errors(valuations, output, interval).result()

    def stream_refit(
        self, inbox: str, output: str, interval: str | None = None
    ) -> DataFrame:
        """Refit a ridge model as new sales arrive."""
        sales = read_stream(self.spark, inbox, "homes")
        return refit_ridge(
            sales, output, spec=self.settings.features, interval=interval
        ).result()

    def query(self, name: str, tables: str, output: str | None = None) -> DataFrame:
        """Run a named query over a directory of tables and optionally write the result."""
        queries = discover_queries()
        if name not in queries:
            raise ValueError(
                f"Unknown query {name!r}; choose from {', '.join(sorted(queries))}"
            )
        result_df = queries[name](self.spark, tables)
        return write_table(result_df, output) if output else result_df

    def _model(self, path: str) -> PriceModel:
        return PriceModel.load(self.spark, path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gablemark", description="Home price modelling on Spark."
    )
    parser.add_argument(
        "--settings", help="a .toml or .json file of rules, features and models"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has decided"
    )
    parser.add_argument(
        "--memory", default="4g", help="the heap, unless spark-submit has decided"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        help_text = inspect.getdoc(method)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(method=method)
        _, *parameters = inspect.signature(method).parameters.values()
        for param in parameters:
            if param.default is param.empty:
                subparser.add_argument(param.name)
            else:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}", default=param.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 for missing or invalid input."""
    args = vars(_build_parser().parse_args(argv))
    method, settings_path, n_rows = map(args.pop, ("method", "settings", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gablemark").setLevel(logging.INFO)
    try:
        settings = Settings.load(settings_path) if settings_path else DEFAULTS
        spark = build_session(args.pop("master"), memory=args.pop("memory"))
        result = method(Commands(spark, settings), **args)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    if isinstance(result, DataFrame):
        result.show(n_rows, truncate=100)
    else:
        print(result)
    return 0
