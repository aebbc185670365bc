"""Rule-driven data validation and cleaning on Spark: store rules in tables, tag columns, and run jobs."""

from tagwarden.plans.cleaner import Cleaner
from tagwarden.plans.rulebook import Rulebook, Tag
from tagwarden.plans.validator import RunOutcome, Validator
from tagwarden.project import Project
from tagwarden.session import build_session
from tagwarden.sources.catalog import Catalog, Subject
from tagwarden.sources.folder import DataFolder
from tagwarden.sources.table import StaleCopyError
from tagwarden.sources.warehouse import Warehouse

__all__ = [
    "Catalog",
    "Cleaner",
    "DataFolder",
    "Project",
    "Rulebook",
    "RunOutcome",
    "StaleCopyError",
    "Subject",
    "Tag",
    "Validator",
    "Warehouse",
    "build_session",
]
