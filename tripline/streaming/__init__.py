"""Structured Streaming jobs: continuous cleaning and delivery ingestion."""

from tripline.streaming.clean_stream import start_clean_trips_stream
from tripline.streaming.delivery_stream import process_deliveries, start_delivery_stream

__all__ = ["start_clean_trips_stream", "process_deliveries", "start_delivery_stream"]
