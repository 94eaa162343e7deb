"""Tests for validation and serialization of the screening configuration."""

from __future__ import annotations

import json
from datetime import date

import pytest

from firstdue import ScreeningConfig


def test_config_json_round_trip():
    config = ScreeningConfig(
        as_of=date(2025, 1, 2), close_flags=("X",), payment_evidence="any"
    )
    assert ScreeningConfig.from_dict(json.loads(config.to_json())) == config


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"tolerance": 3}, "unknown settings: tolerance"),
        ({"tolerance_days": -1}, "tolerance_days must be"),
        ({"fpd_window_days": "30"}, "fpd_window_days must be"),
        ({"spd_dpd": "last"}, "spd_dpd must be one of"),
        ({"close_flags": "BPP"}, "close_flags must be"),
        ({"product_aliases": {"Leasing": "LEASING"}}, "'Leasing' must be upper case"),
    ],
)
def test_validation_error_identifies_invalid_setting(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        ScreeningConfig.from_dict(settings)
