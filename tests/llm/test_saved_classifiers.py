"""Test that classifiers predict identically after a save/load round trip, using synthetic texts."""

import numpy as np
import pyarrow as pa

from gablemark.llm.language_id import LanguageModel, fit_language_model
from gablemark.llm.quality_network import QualityNetwork, train

TEXTS = pa.array(["the cat sat on the mat", "die Katze saß", "$$$ ### 123", "", None])


def test_language_model_save_load_round_trip(spark, table, tmp_path):
    labelled_df = table(
        "text string, lang string", zip(TEXTS.to_pylist(), ["en", "de", "none"])
    )
    model = fit_language_model(labelled_df, order=6)
    path = str(tmp_path / "languages.json")
    model.save(spark, path)
    predictions = LanguageModel.load(spark, path).predict(TEXTS)
    assert predictions.field("lang_pred").to_pylist() == [
        "en",
        "de",
        "und",
        "und",
        "und",
    ]
    assert predictions == model.predict(TEXTS)


def test_quality_network_save_load_round_trip(spark, tmp_path):
    network = train(TEXTS[:3], np.array([1, 1, 0]), 20, 1)
    path = str(tmp_path / "quality.json")
    network.save(spark, path)
    scores = QualityNetwork.load(spark, path).probabilities(TEXTS)
    assert scores[0].as_py() > 0.5 > scores[2].as_py()
    assert scores == network.probabilities(TEXTS)
