"""Thresholds and weights shared by the operators.

Targets, bands, weights and rates are the ones the inventory and logistics
reports use.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ScorecardPreset:
    """Weights and status bands of a supplier scorecard.

    ``weights`` maps a score component to its weight; components are
    OTDPercent, QualityRate, OrderAccuracy, SpeedScore and CostScore.
    ``bands`` lists (lower bound, label) from the highest bound down; a score
    under every bound, or a null score, gets ``fallback``.
    """

    weights: tuple[tuple[str, float], ...]
    bands: tuple[tuple[float, str], ...]
    fallback: str = "Critical"


# Logistics page scorecard: on-time .30, quality .25, accuracy .20,
# speed .15, cost .10; Healthy from 90, Warning from 80.
SCORECARD_A = ScorecardPreset(
    weights=(
        ("OTDPercent", 0.30),
        ("QualityRate", 0.25),
        ("OrderAccuracy", 0.20),
        ("SpeedScore", 0.15),
        ("CostScore", 0.10),
    ),
    bands=((90.0, "Healthy"), (80.0, "Warning")),
)

# Control tower scorecard: on-time .35, quality .30, speed .20, cost .15;
# Preferred from 85, Watchlist from 75.
SCORECARD_B = ScorecardPreset(
    weights=(
        ("OTDPercent", 0.35),
        ("QualityRate", 0.30),
        ("SpeedScore", 0.20),
        ("CostScore", 0.15),
    ),
    bands=((85.0, "Preferred"), (75.0, "Watchlist")),
)


@dataclass(frozen=True)
class Settings:
    """All parameters of the reports, with the defaults the pages use."""

    # Product without any inventory line is served from this hub.
    default_hub: str = "Central Warehouse"
    # A delivery is "late" (long delay) when it arrives more than this many
    # days after the promised date.
    late_after_days: int = 3
    # Monthly holding cost as a share of stock value.
    holding_rate: str = "0.02"
    # Freight budget per mile.
    freight_rate_per_mile: str = "2.00"
    # Share of freight cost attributed to fuel.
    fuel_share: float = 0.25
    # Monthly sales target: mean monthly units times this factor.
    sales_target_factor: float = 1.05
    # Lead time target in days.
    lead_time_target_days: int = 8
    # On-time and quality targets of the executive and control tower pages.
    otd_target: float = 95.0
    quality_target: float = 98.0
    accuracy_target: float = 100.0
    # OTD gauge bands (logistics page); the control tower draws 95 / 80.
    gauge_high: float = 90.0
    gauge_low: float = 75.0
    # Route rating bands.
    route_preferred_otd: float = 90.0
    route_satisfied_otd: float = 75.0
    # Carrier-mode advice thresholds.
    fragile_damage_rate: float = 2.5
    slow_carrier_delay: float = 2.0
    # Hub map defaults for hubs without orders.
    hub_missing_shipments: int = 10
    hub_min_shipments: int = 5
    scorecard_a: ScorecardPreset = field(default=SCORECARD_A)
    scorecard_b: ScorecardPreset = field(default=SCORECARD_B)


DEFAULT_SETTINGS = Settings()
