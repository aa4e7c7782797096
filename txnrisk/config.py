"""Thresholds and score weights for the detection rules."""

import tomllib
from dataclasses import dataclass, fields
from datetime import timedelta


@dataclass(frozen=True)
class RiskConfig:
    """Thresholds, windows and points used to score payments. The defaults are the bank's standard policy."""

    velocity_span: timedelta = timedelta(minutes=10)
    velocity_max_count: int = 5
    velocity_points: int = 25

    amount_lookback: int = 30
    amount_span: timedelta = timedelta(days=30)
    amount_factor: int = 3
    amount_points: int = 20

    travel_span: timedelta = timedelta(minutes=30)
    travel_points: int = 30

    watchlist_span: timedelta = timedelta(days=7)
    watchlist_max_count: int = 2
    watchlist_points: int = 15

    dormancy_gap: timedelta = timedelta(days=60)
    dormancy_amount: int = 10_000
    dormancy_points: int = 20

    round_unit: int = 1_000
    round_span: timedelta = timedelta(hours=24)
    round_min_count: int = 3
    round_points: int = 10

    # The batch scan flags total scores >= `flag_threshold`; the arrival check flags total scores > `arrival_limit`.
    flag_threshold: int = 40
    arrival_limit: int = 30
    score_cap: int = 100

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            zero = field.type()
            if not isinstance(value, field.type) or value < zero:
                raise ValueError(
                    f"{field.name} must be a non-negative {field.type.__name__}, not {value!r}"
                )
        if not (self.amount_lookback and self.round_unit):
            raise ValueError("amount_lookback and round_unit must be positive")

    @classmethod
    def from_toml(cls, text: str) -> "RiskConfig":
        """Build a config from the defaults and TOML overrides. Durations are inline tables, e.g. `{minutes = 5}`."""
        overrides = tomllib.loads(text).items()
        return cls(
            **{
                name: timedelta(**value) if isinstance(value, dict) else value
                for name, value in overrides
            }
        )


DEFAULT_RISK_CONFIG = RiskConfig()
