"""Customer churn analytics on Apache Spark: load, profile, prepare, train, tune, explain and score."""

from holdfast.problem import Problem
from holdfast.session import build_session

__all__ = ["Problem", "build_session"]
__version__ = "0.2.0"
