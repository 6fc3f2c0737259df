"""A Spark lakehouse for monthly taxi-trip files: ingestion, labelling, modelling, validation and analytics."""

from meterlake.errors import DataError
from meterlake.session import build_session
from meterlake.sources.extract import Extract
from meterlake.sources.lake import Lake
from meterlake.sources.landing import LandingZone

__all__ = ["DataError", "Extract", "Lake", "LandingZone", "build_session"]
