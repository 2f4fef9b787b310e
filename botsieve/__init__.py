"""Batch and streaming bot detection for ad clickstreams on Spark."""

from botsieve.settings import DEFAULTS, RuleLimits, Settings

__all__ = ["DEFAULTS", "RuleLimits", "Settings"]
