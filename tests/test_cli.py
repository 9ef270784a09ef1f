"""End-to-end CLI tests, from a raw sales CSV file to a home price prediction."""

import json
import tomllib

import pandas as pd
import pytest

from gablemark.cli import main
from gablemark.models.price_model import PriceModel
from gablemark.settings import Settings
from tests.awkward_tables import build_tables, write_rows
from tests.support import HOME_COLUMNS, read_pandas_table

QUICK_SETTINGS = """
[training]
folds = 3
candidates.Line = { kind = "linear" }
candidates.Trees = { kind = "boosting", n_trees = 40 }
grids.linear.alpha = [0.5, 25.0]
"""

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def boosted_model(spark, plain_sales, tmp_path_factory):
    model = PriceModel.fit(
        "Trees", plain_sales, Settings.from_dict(tomllib.loads(QUICK_SETTINGS))
    )
    return model.save(spark, str(tmp_path_factory.mktemp("models")))


def test_train_evaluate_and_score_from_csv_without_keys(plain_dir, tmp_path, capsys):
    sales_path, settings_path, output_dir = (
        tmp_path / name for name in ("sales.csv", "quick.toml", "output")
    )
    homes = read_pandas_table(plain_dir, "homes")[HOME_COLUMNS]
    homes.assign(age=homes.age.mask(homes.index % 40 == 0)).to_csv(
        sales_path, index=False
    )
    settings_path.write_text(QUICK_SETTINGS)

    def run_cli(*args):
        assert main(list(map(str, ["--settings", settings_path, *args]))) == 0
        return capsys.readouterr().out

    models_dir = output_dir / "models"
    assert "Trees" in run_cli("run", sales_path, output_dir)
    assert "Line" in run_cli(
        "train", output_dir / "processed", models_dir, output_dir / "reports"
    )
    assert "alpha=25.0" in run_cli("tune", output_dir / "processed", "linear")
    assert "price_range" in run_cli(
        "evaluate", output_dir / "processed", models_dir, output_dir / "reports"
    )
    assert (
        run_cli("score", sales_path, models_dir, output_dir / "scores")
        .strip()
        .endswith("scored.csv")
    )
    assert (
        len(pd.concat(map(pd.read_csv, output_dir.glob("scores/*/scored.csv/part-*"))))
        == 585
    )
    home = json.loads(homes.iloc[1].to_json())
    price = float(run_cli("price", json.dumps(home), models_dir))
    assert price == pytest.approx(home["price"], rel=0.2)


@pytest.mark.parametrize(
    ("command", "table_name", "column"),
    [
        ("stream-ingest INBOX OUTPUT", "listings", "remarks"),
        ("stream-score INBOX MODEL OUTPUT", "listings", "prediction_confidence"),
        ("stream-prices INBOX MODEL OUTPUT", "listings", "predicted_price"),
        ("stream-review INBOX MODEL OUTPUT", "listings", "deviation"),
        ("stream-feeds INBOX OUTPUT", "listings", "is_valid"),
        ("stream-errors INBOX OUTPUT", "valuations", "n_review"),
        ("stream-refit INBOX OUTPUT", "homes", "coefficient"),
        ("first-look INBOX OUTPUT", "homes", "duplicate_rows"),
        ("explore INBOX OUTPUT", "homes", "topic"),
        ("prepare INBOX OUTPUT", "homes", "age_category"),
        ("validate-files INBOX", "home_file_lines", "extra_columns"),
        ("ingest-files INBOX OUTPUT", "home_file_lines", "line_no"),
        ("score-files INBOX MODEL OUTPUT", "home_file_lines", "predicted_price"),
    ],
)
def test_command_prints_result(
    boosted_model, tmp_path, capsys, command, table_name, column
):
    write_rows(
        tmp_path / "inbox" / "rows.parquet", table_name, build_tables()[table_name]
    )
    paths = {
        "INBOX": tmp_path / "inbox",
        "MODEL": boosted_model,
        "OUTPUT": tmp_path / "output",
    }
    assert main([str(paths.get(arg, arg)) for arg in command.split()]) == 0
    header, *rows = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert column in header
    assert rows


def test_exports_processed_table_as_csv_with_header(plain_dir, tmp_path):
    args = [f"{plain_dir}/homes.parquet", f"{tmp_path}/processed"]
    assert main(["prepare", *args, "--export", f"{tmp_path}/sales.csv"]) == 0
    exported = pd.concat(map(pd.read_csv, tmp_path.glob("sales.csv/part-*")))
    stored = pd.read_parquet(tmp_path / "processed" / "snapshot=0")
    pd.testing.assert_frame_equal(
        exported, stored.fillna(float("nan")), check_dtype=False
    )
