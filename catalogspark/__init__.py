"""Build, validate and search a consolidated ingredient catalogue with Spark."""

from catalogspark.explorer import Explorer
from catalogspark.session import build_session, temporary_steps
from catalogspark.settings import Rates, Settings
from catalogspark.sources.store import Store

__all__ = ["Explorer", "Rates", "Settings", "Store", "build_session", "temporary_steps"]
