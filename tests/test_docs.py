"""Tests that the documentation stays in sync with the code."""

import json
import re
from dataclasses import asdict
from pathlib import Path

from gablemark.cli import Commands
from gablemark.settings import DEFAULTS, Boosting, Forest, Settings
from gablemark.sources.tables import load_table

ROOT = Path(__file__).resolve().parent.parent


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text()
    for name in vars(Commands):
        assert name.startswith("_") or f"`{name.replace('_', '-')}`" in readme


def test_example_settings_match_defaults():
    example = Settings.load(str(ROOT / "examples/settings.toml"))
    assert json.dumps(asdict(example)) == json.dumps(asdict(DEFAULTS))


def test_readme_example_runs(spark, plain_dir, capsys, monkeypatch):
    monkeypatch.setitem(
        DEFAULTS.training.candidates, "RandomForest", Forest(2, max_depth=4)
    )
    monkeypatch.setitem(DEFAULTS.training.candidates, "GradientBoosting", Boosting(10))
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    sales_df, listings_df = (
        load_table(spark, plain_dir, name) for name in ("homes", "listings")
    )
    exec(example, {"sales": sales_df, "listings": listings_df})
    assert "predicted_price" in capsys.readouterr().out
