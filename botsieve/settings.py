"""Detector configuration: windows, rule limits, TTLs and endpoints. Durations are in seconds."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass

# Behavioural analyses treat events further apart than this gap as unrelated.
SESSION_GAP_SECONDS = 600


def _read_toml(path: str) -> dict:
    with open(path, "rb") as config_file:
        return tomllib.load(config_file)


@dataclass(frozen=True)
class Endpoints:
    """Connection settings for the Kafka source and the optional Redis sink."""

    brokers: str = "localhost:9092"
    topic: str = "bot-logs"
    group: str = "bot-logs-group-1"
    redis: str | None = None

    @classmethod
    def from_toml(cls, path: str) -> Endpoints:
        """Load the ``[endpoints]`` table from a TOML settings file."""
        return cls(**_read_toml(path).get("endpoints", {}))


@dataclass(frozen=True)
class RuleLimits:
    """Thresholds per IP and window, above which the IP is flagged as a bot.

    ``None`` disables a rule. Disabling the ratio rule also disables the no-views check.
    """

    events: int | None = 10
    ratio: int | None = 3
    categories: int | None = 10

    @property
    def spread_decides(self) -> bool:
        """Whether the category rule can flag a window that the event rule does not."""
        if self.categories is None:
            return False
        return self.events is None or self.categories < self.events

    @property
    def category_cap(self) -> int | None:
        """The set size above which the category rule fires, or ``None`` if it is disabled."""
        return None if self.categories is None else max(self.categories, 0)


@dataclass(frozen=True)
class Settings:
    """Windowing, watermark, batch interval, TTL and rule settings for the detector."""

    window_seconds: int = 10
    watermark_seconds: int = 10
    batch_seconds: int = 10
    statistics_ttl: int = 600
    bot_ttl: int = 600
    limits: RuleLimits = RuleLimits()

    def __post_init__(self) -> None:
        for name in ("window_seconds", "batch_seconds", "statistics_ttl", "bot_ttl"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        if self.watermark_seconds < 0:
            raise ValueError("watermark_seconds must not be negative")

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load TOML settings keyed by field name; ``false`` under ``[limits]`` disables a rule."""
        config = _read_toml(path)
        config.pop("endpoints", None)
        limits = {
            rule: None if limit is False else limit
            for rule, limit in config.pop("limits", {}).items()
        }
        return cls(**config, limits=RuleLimits(**limits))


DEFAULTS = Settings()
