"""Tierwell: a medallion (bronze, silver, gold) data lake on Spark for monthly data files."""

from tierwell.datasets.dataset import Dataset
from tierwell.datasets.taxi import TAXI
from tierwell.errors import LakeError
from tierwell.periods import FileNaming, Period
from tierwell.plans.lake import Lake
from tierwell.plans.run import resume_lake, run_lake
from tierwell.sources.landing import LandingFolder
from tierwell.tables.namespace import Namespace

__all__ = [
    "TAXI",
    "Dataset",
    "FileNaming",
    "Lake",
    "LakeError",
    "LandingFolder",
    "Namespace",
    "Period",
    "resume_lake",
    "run_lake",
]
