from dataclasses import replace
from pathlib import Path

import pytest

from tastemill.settings import DEFAULTS, SettingsError, load_settings

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "conf" / "tastemill.toml"


def test_example_config_matches_defaults(monkeypatch):
    monkeypatch.setenv("DATA_ROOT", "/data")

    expected = replace(DEFAULTS, data_dir="/data/raw", output_dir="/data/tastemill")
    assert load_settings(EXAMPLE_CONFIG_PATH) == expected


def test_partial_config_falls_back_to_defaults(tmp_path, monkeypatch):
    monkeypatch.setenv("EVENTS", "/events")
    path = tmp_path / "settings.toml"
    path.write_text('[factors]\nrank = 4\n[inputs]\ninteractions = "${EVENTS}/2022"')

    settings = load_settings(path)

    assert settings.factors == replace(DEFAULTS.factors, rank=4)
    assert settings.inputs == {"interactions": "/events/2022"}


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("[factors]\nrnak = 4", "unknown settings"),
        ("[factors]\nrank = 0", "rank must be above 0"),
        ("[factors]\nrank = 'ten'", "rank must be above 0"),
        ("[serving]\nstage = ''", "must not be empty"),
        ("[approximation]\ntarget_recall = 1.5", "at most 1"),
        ("[tuning]\nranks = []", "must not be empty"),
        ("output_dir = '${NOT_SET_ANYWHERE}'", "NOT_SET_ANYWHERE"),
        ("output_dir =", "not valid TOML"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, content, message):
    path = tmp_path / "settings.toml"
    path.write_text(content)

    with pytest.raises(SettingsError, match=message):
        load_settings(path)
