"""Job configuration: storage locations and model settings, loaded from a TOML file."""

import os
import tomllib
from dataclasses import dataclass, field, fields, is_dataclass
from datetime import date
from string import Template
from typing import Any

PRODUCTION = "Production"
STAGING = "Staging"


class SettingsError(ValueError):
    """Raised when the configuration contains an unknown setting or an invalid value."""


def _require_positive(section: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(section, name)
        if not (isinstance(value, int | float) and value > 0):
            raise SettingsError(f"{name} must be above 0, not {value!r}")


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. ``reg_param`` is scaled by each user's or item's rating count."""

    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = 7

    def __post_init__(self) -> None:
        _require_positive(self, "rank", "max_iter", "reg_param")


@dataclass(frozen=True)
class TuningSettings:
    """The ALS hyperparameter grid and the number of models to fit in parallel."""

    ranks: tuple[int, ...] = (5, 10, 20)
    reg_params: tuple[float, ...] = (0.01, 0.1)
    parallel_fits: int = 3

    def __post_init__(self) -> None:
        _require_positive(self, "parallel_fits")
        if not (self.ranks and self.reg_params):
            raise SettingsError("ranks and reg_params must not be empty")


@dataclass(frozen=True)
class TextSettings:
    """TF-IDF keeps the ``max_features`` most frequent terms found in at least ``min_df`` items."""

    max_features: int = 10_000
    min_df: int = 5
    embedding_size: int = 32

    def __post_init__(self) -> None:
        _require_positive(self, "max_features", "min_df", "embedding_size")


@dataclass(frozen=True)
class RankerSettings:
    """Neural ranker hyperparameters and the number of candidates retrieved per base model.

    The click log is split into ``periods`` of equal traffic, and the last one is held out.
    """

    hidden_units: int = 8
    max_iter: int = 30
    candidates: int = 20
    periods: int = 5
    seed: int = 7

    def __post_init__(self) -> None:
        _require_positive(self, "hidden_units", "max_iter", "candidates", "periods")


@dataclass(frozen=True)
class ServingSettings:
    """The models to serve and the default number of recommendations.

    In an A/B test, one in ``staging_one_in`` users is routed to the Staging model.
    """

    stage: str = PRODUCTION
    factor_model: str = "als-factors"
    text_model: str = "tfidf-descriptions"
    default_k: int = 10
    staging_one_in: int = 10

    def __post_init__(self) -> None:
        _require_positive(self, "default_k", "staging_one_in")
        if not (self.stage and self.factor_model and self.text_model):
            raise SettingsError("stage, factor_model and text_model must not be empty")


@dataclass(frozen=True)
class ApproximationSettings:
    """Approximate nearest neighbor search settings.

    The search widens until it reaches ``target_recall`` on ``trial_queries`` sample queries.
    Clusters are fitted on all rows. Every task holds the centroids in memory, so their number is
    capped at ``max_clusters`` and each text centroid keeps its top ``centroid_terms`` terms by
    weight. Poor clustering increases runtime but does not reduce recall.
    """

    target_recall: float = 0.95
    trial_queries: int = 512
    iterations: int = 3
    max_clusters: int = 16_384
    centroid_terms: int = 256

    def __post_init__(self) -> None:
        _require_positive(self, *(f.name for f in fields(self)))
        if self.target_recall > 1:
            raise SettingsError(
                f"target_recall must be at most 1, not {self.target_recall}"
            )


@dataclass(frozen=True)
class AlertSettings:
    """Monthly drift thresholds that trigger retraining.

    All metrics except the population stability index are compared with their pooled value over
    all previous months.
    """

    max_psi: float = 0.1
    max_rmse_ratio: float = 1.1
    max_coverage_drop: float = 0.05
    max_unknown_words_rise: float = 0.05


@dataclass(frozen=True)
class StreamSettings:
    """Without a ``trigger_interval``, a streaming query processes the available files and stops."""

    max_files_per_trigger: int = 1000
    trigger_interval: str | None = None

    def __post_init__(self) -> None:
        _require_positive(self, "max_files_per_trigger")


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    The CLI passes ``data_dir`` to the jobs, and ``inputs`` overrides individual table paths.
    ``output_dir`` stores datasets, models and streaming checkpoints; if unset, each run gets a new
    directory in the cluster's shared storage. Incremental jobs backfill their stored tables from
    the interactions before ``backfill_until``.
    """

    data_dir: str | None = None
    output_dir: str | None = None
    inputs: dict[str, str] = field(default_factory=dict)
    backfill_until: date = date(2022, 12, 1)
    factors: FactorSettings = FactorSettings()
    tuning: TuningSettings = TuningSettings()
    text: TextSettings = TextSettings()
    ranker: RankerSettings = RankerSettings()
    serving: ServingSettings = ServingSettings()
    approximation: ApproximationSettings = ApproximationSettings()
    alerts: AlertSettings = AlertSettings()
    stream: StreamSettings = StreamSettings()


DEFAULTS = Settings()


def load_settings(path: str | os.PathLike) -> Settings:
    """Load settings from a TOML file, expanding ``${NAME}`` environment variables in strings."""
    with open(path, "rb") as file:
        try:
            return _build_section(Settings, tomllib.load(file))
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(f"{path} is not valid TOML: {error}") from None


def _build_section(section_cls: type, values: dict[str, Any]) -> Any:
    field_types = {f.name: f.type for f in fields(section_cls)}
    if unknown_keys := sorted(values.keys() - field_types.keys()):
        raise SettingsError(
            f"unknown settings {unknown_keys}; choose from {sorted(field_types)}"
        )
    kwargs = {
        name: (
            _build_section(field_types[name], value)
            if is_dataclass(field_types[name])
            else _expand_env_vars(value)
        )
        for name, value in values.items()
    }
    return section_cls(**kwargs)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(entry) for name, entry in value.items()}
    if isinstance(value, list):
        return tuple(value)
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(os.environ)
    except KeyError as missing_var:
        raise SettingsError(
            f"{value!r} needs the environment variable {missing_var}"
        ) from None
