"""Growth analytics for many online stores, on Apache Spark."""

from tillwise.rules import Rules
from tillwise.session import build_session

__all__ = ["Rules", "build_session"]
__version__ = "0.1.0"
