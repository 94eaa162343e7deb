"""Early payment default screening for consumer loans and credit cards on Apache Spark."""

from firstdue.config import ScreeningConfig
from firstdue.plans.options import Options
from firstdue.plans.publishing import PublishedScreening
from firstdue.plans.screening import Screening
from firstdue.session import build_session
from firstdue.sources.inputs import CatalogInputs, FolderInputs
from firstdue.sources.warehouse import Warehouse

__all__ = [
    "CatalogInputs",
    "FolderInputs",
    "Options",
    "PublishedScreening",
    "Screening",
    "ScreeningConfig",
    "Warehouse",
    "build_session",
]
