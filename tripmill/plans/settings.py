"""Job settings, preset variants and TOML parsing."""

import dataclasses
import hashlib
import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from tripmill.errors import SettingsError, require_choice
from tripmill.operators.cleaning import DEFAULT_CLEANING, CleaningConfig
from tripmill.operators.star import DEFAULT_LAYOUT, StarLayout
from tripmill.plans.ingest import SOURCE_KINDS, Source
from tripmill.schema import DERIVED_MEASURES
from tripmill.sources.feed import RetryPolicy
from tripmill.storage.database import DatabaseSettings
from tripmill.storage.folder import FORMAT_OPTIONS


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a job run.

    ``target`` is a folder or a database; if unset, the star schema is written alongside the stage outputs.
    Each run gets its own subfolder of ``work_folder``, which defaults to the cluster's shared folder.
    The transformed stage is always materialized because the load reads it twice; ``raw`` and ``clean`` are
    materialized if listed in ``stored_stages``, and otherwise run in the same pass as the next stage.
    ``traceable`` keeps the source's order columns in the fact table. ``verify`` reads the row counts back
    from the target and fails if they differ from the loaded counts.
    """

    source: Source
    target: str | DatabaseSettings | None = None
    work_folder: str | None = None
    min_rows: int = 1000
    cleaning: CleaningConfig = DEFAULT_CLEANING
    layout: StarLayout = DEFAULT_LAYOUT
    stored_stages: Sequence[str] = ("raw", "clean")
    stage_format: str = "parquet"
    described_features: Sequence[str] = ()
    traceable: bool = False
    verify: bool = False

    def __post_init__(self) -> None:
        require_choice("stage_format", self.stage_format, FORMAT_OPTIONS)
        for stage in self.stored_stages:
            require_choice("stored_stages", stage, ("raw", "clean"))

    def fingerprint(self) -> str:
        """Return a hash that changes with any setting that affects a run's output or destination."""
        destination = (
            self.target.url
            if isinstance(self.target, DatabaseSettings)
            else self.target
        )
        return hashlib.sha256(repr((self, destination)).encode()).hexdigest()


_ONE_PASS = {"stored_stages": (), "described_features": DERIVED_MEASURES}

VARIANTS: dict[str, dict[str, Any]] = {
    # Materializes every stage and applies the bounding box filter if the source has coordinates.
    "standard": {},
    # Treats a page with a malformed pickup timestamp as corrupt and rejects the entire page.
    "feed": {"cleaning": CleaningConfig(box="off", junk_pickup="refuse_batch")},
    # For deliveries, where invalid files are rejected before cleaning. No minimum row count applies.
    "strict": {
        **_ONE_PASS,
        "min_rows": 0,
        "cleaning": CleaningConfig(box="off"),
        "layout": StarLayout(first_id=1),
    },
    # Accepts only the timestamp format of each column's first value, and verifies row counts after the load.
    "verified": {
        **_ONE_PASS,
        "min_rows": 0,
        "cleaning": CleaningConfig(box="off", uniform_times=True),
        "layout": StarLayout(first_id=1, payment_ids="positional"),
        "verify": True,
    },
    # For sources with a subset of the columns: pickup coordinates only, and an optional payment type.
    "narrow": {
        **_ONE_PASS,
        "min_rows": 0,
        "cleaning": CleaningConfig(box="pickup"),
        "layout": StarLayout(first_id=1),
        "described_features": (*DERIVED_MEASURES, "pickup_hour"),
        "verify": True,
    },
    # Denormalizes the hour and payment type into the fact table so consumers can avoid a join.
    "flat": {
        **_ONE_PASS,
        "cleaning": CleaningConfig(box="pickup"),
        "layout": StarLayout(time_ids="positional", facts="flat"),
    },
}


def variant(name: str, source: Source, **overrides: Any) -> JobSettings:
    """Build settings for a source from a preset in ``VARIANTS``, applying any ``overrides``."""
    require_choice("variant", name, VARIANTS)
    return JobSettings(source, **{**VARIANTS[name], **overrides})


def load_settings(path: str) -> JobSettings:
    """Read settings from a TOML file."""
    try:
        with open(path, "rb") as file:
            return parse_settings(tomllib.load(file))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error


def parse_settings(config: Mapping[str, Any]) -> JobSettings:
    """Build settings from a mapping with the same structure as the TOML file. Unknown keys raise an error."""
    options = dict(config)
    try:
        base = variant(
            options.pop("variant", "standard"),
            _parse_source(dict(options.pop("source", {}))),
        )
        limits = dataclasses.replace(base.cleaning.limits, **options.pop("limits", {}))
        options["cleaning"] = dataclasses.replace(
            base.cleaning, limits=limits, **options.get("cleaning", {})
        )
        options["layout"] = dataclasses.replace(
            base.layout, **options.get("layout", {})
        )
        if isinstance(options.get("target"), Mapping):
            options["target"] = _parse_database(dict(options["target"]))
        return dataclasses.replace(base, **options)
    except TypeError as error:
        raise SettingsError(str(error)) from error


def _parse_source(section: dict[str, Any]) -> Source:
    kind = section.pop("kind", None)
    require_choice("source.kind", kind, SOURCE_KINDS)
    if "retry" in section:
        section["retry"] = RetryPolicy(**section["retry"])
    return SOURCE_KINDS[kind](**section)


def _parse_database(section: dict[str, Any]) -> DatabaseSettings:
    """Parse database settings. ``password_from`` names an environment variable, keeping secrets out of the file."""
    if env_var := section.pop("password_from", None):
        if env_var not in os.environ:
            raise SettingsError(f"the environment variable {env_var} is not set")
        section["password"] = os.environ[env_var]
    return DatabaseSettings(**section)
