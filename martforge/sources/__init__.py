"""Readers for landing data: exported landing zones, CSV source files, and
conforming a batch to its landing table."""

from martforge.sources.landing import LANDING_FILES, LandingZone, source_batch

__all__ = ["LANDING_FILES", "LandingZone", "source_batch"]
