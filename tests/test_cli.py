"""Tests for the CLI and its settings."""

import pytest

from catalogspark.cli import main
from tests.support import collect_sorted_tuples, write_tables


def test_job_runs_with_settings_from_config_file(spark, tmp_path, store, capsys):
    listings = [{"price_raw": "$10"}, {"price_raw": "£10"}]
    data_dir = write_tables(tmp_path / "data", listings=listings)
    config_path = tmp_path / "settings.yaml"
    config_path.write_text("rates:\n  exchange: {USD: 0.5}\n")
    options = ["--out", store.root, "--config", str(config_path), "--format", "csv"]
    assert main(["price_normalize", data_dir, *options]) == 0
    result = store.table("results/price_normalize", "csv")
    assert capsys.readouterr().out.split() == result.current_folders()
    assert collect_sorted_tuples(result.read()) == [
        (1, "USD", "kg", 5.0),
        (2, "GBP", "kg", 11.68),
    ]


def test_tripped_circuit_breaker_returns_nonzero_exit_code(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data", listings=[{}, {"ingredient_name": "Water"}]
    )
    command = ["source_error_breaker", data_dir, "--out", store.root]
    assert main(command) == 1
    assert main([*command, "--set", "max_error_rate=0.5"]) == 0


@pytest.mark.parametrize("setting", ["fuzzy_threshold=2", "unknown=1", "fresh"])
def test_rejects_invalid_settings(setting, capsys):
    with pytest.raises(SystemExit):
        main(["dedup_fuzzy", "data", "--out", "out", "--set", setting])
    assert "invalid settings" in capsys.readouterr().err
