"""Schema-driven event ingestion on Spark: load raw JSON into typed tables and record rejects with their reasons."""

from eventsluice.catalogue import Catalogue
from eventsluice.operators.gate import accepted, classify, rejected
from eventsluice.schema import EventSchema, Field, InvalidSchema
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Table
from eventsluice.sources.messages import DeliveryFiles, KafkaTopics, LineFolders
from eventsluice.streaming.consumer import Consumer, consume_into
from eventsluice.streaming.fleet import catalogue_fleet

__all__ = [
    "Catalogue",
    "Consumer",
    "DeliveryFiles",
    "EventSchema",
    "Field",
    "InvalidSchema",
    "KafkaTopics",
    "Lake",
    "LineFolders",
    "Table",
    "accepted",
    "catalogue_fleet",
    "classify",
    "consume_into",
    "rejected",
]
