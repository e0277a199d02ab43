"""Subscription, revenue and attribution analytics on Apache Spark."""

from termwise.models.derived import Models
from termwise.settings import Settings
from termwise.sources.feeds import Feeds
from termwise.sources.warehouse import Warehouse

__all__ = ["Feeds", "Models", "Settings", "Warehouse"]
