"""Tests that model training fails unless it converges within tolerance."""

import pytest

from meterlake import Extract
from meterlake.errors import ConvergenceError
from meterlake.models import linear, predictions


def test_training_raises_and_saves_no_model_at_max_iterations(
    spark, small_extract, tmp_path, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        predictions.CARD_TIP_MODEL.train(
            Extract(spark, small_extract).trips(), str(tmp_path / "model")
        )
    assert not (tmp_path / "model").exists()
