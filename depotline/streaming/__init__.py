"""Structured Streaming jobs that keep delivery and freight figures current."""

from depotline.streaming.live import (
    LiveJob,
    live_delivery_kpis_result,
    live_freight_by_mode_result,
    start_live_delivery_kpis,
    start_live_freight_by_mode,
    stream_location,
)

__all__ = [
    "LiveJob",
    "live_delivery_kpis_result",
    "live_freight_by_mode_result",
    "start_live_delivery_kpis",
    "start_live_freight_by_mode",
    "stream_location",
]
