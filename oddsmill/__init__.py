"""Ingestion, cleaning, loading and reporting of prediction-market events on Apache Spark."""

from oddsmill.session import get_session
from oddsmill.sources.dataset import open_dataset
from oddsmill.sources.topic import FolderTopic, KafkaTopic
from oddsmill.sources.warehouse import Warehouse

__all__ = ["FolderTopic", "KafkaTopic", "Warehouse", "get_session", "open_dataset"]
