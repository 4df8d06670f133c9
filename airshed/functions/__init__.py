"""Column expressions shared by the batch, streaming and analytics code."""

from airshed.functions.expressions import (
    AQI_BANDS,
    AQI_LABELS,
    TEMPERATURE_BANDS,
    UNHEALTHY_AQI_LABELS,
    aqi_category,
    calendar_parts,
    clean_number,
    parse_ingested_at,
    parse_observed_at,
    reading_id,
    round_half_away,
    round_half_even,
    temperature_band,
    who_flags,
)
from airshed.functions.positions import with_positions

__all__ = [
    "AQI_BANDS",
    "AQI_LABELS",
    "TEMPERATURE_BANDS",
    "UNHEALTHY_AQI_LABELS",
    "aqi_category",
    "calendar_parts",
    "clean_number",
    "parse_ingested_at",
    "parse_observed_at",
    "reading_id",
    "round_half_away",
    "round_half_even",
    "temperature_band",
    "who_flags",
    "with_positions",
]
