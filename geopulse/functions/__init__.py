"""Column expressions shared by every layer: epochs, lag, exact rounding, labels."""

from geopulse.functions.labels import status_label
from geopulse.functions.numeric import ratio_round_half_away
from geopulse.functions.time import (
    epoch_ntz,
    epoch_micros,
    epoch_seconds_floor,
    lag_seconds,
    ntz_from_epoch_micros,
    ntz_from_epoch_millis,
    ntz_from_instant_utc,
    ntz_literal,
)

__all__ = [
    "epoch_ntz",
    "epoch_micros",
    "epoch_seconds_floor",
    "lag_seconds",
    "ntz_from_epoch_micros",
    "ntz_from_epoch_millis",
    "ntz_from_instant_utc",
    "ntz_literal",
    "ratio_round_half_away",
    "status_label",
]
