"""Tests for hyperparameter search configuration in the end-to-end pipeline."""

import json
import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from cardsieve.defaults import MODEL_FEATURES
from cardsieve.errors import ConfigurationError
from cardsieve.plans import evaluate, reproduce
from cardsieve.sources.tables import read_table
from tests.support import stored


def test_unknown_parameter_raises_configuration_error(spark, tmp_path):
    (tmp_path / "parameters.toml").write_text(
        'input_path = "a"\noutput_dir = "b"\n[search]\ntrails = 3\n'
    )
    with pytest.raises(ConfigurationError, match="trails"):
        reproduce.reproduce(spark, f"{tmp_path}/parameters.toml")
