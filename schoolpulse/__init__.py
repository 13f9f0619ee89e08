"""Engagement, renewal and churn analytics for schools that subscribe to a learning platform."""

from schoolpulse.rules import Rules
from schoolpulse.session import build_session

__all__ = ["Rules", "build_session"]
