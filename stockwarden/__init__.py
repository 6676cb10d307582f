"""Supply-chain exception analytics on Spark."""

from stockwarden.config import Thresholds
from stockwarden.session import build_session

__all__ = ["Thresholds", "build_session"]
