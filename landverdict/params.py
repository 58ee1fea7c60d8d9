"""Thresholds and constants of the compliance rules, in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # forest-code cut-off: clearing or embargo on or after this date blocks credit
    cutoff_date: dt.date = dt.date(2008, 7, 22)
    # overlaps at or below this many hectares are treated as drawing noise
    noise_ha: float = 0.1
    # minimum overlap (ha) for a parcel to count as overlapping a traditional territory
    territory_min_overlap_ha: float = 0.1
    # spatial risk stack: overlays need more than 1 m² (0.0001 ha); alerts need more than 0.0001 ha
    overlay_min_m2: float = 1.0
    alert_min_ha: float = 0.0001
    # nearest-biome search radius
    biome_max_distance_m: float = 1000.0
    # disc radius around an embargo reported only as a point
    point_buffer_m: float = 50.0
    # slope rules (degrees)
    high_slope_deg: float = 45.0
    blocking_slope_deg: float = 48.0
    # vegetation index rules
    low_vegetation_ndvi: float = 0.3
    degraded_margin_ndvi: float = 0.4
    recovering_margin_ndvi: float = 0.6
    selective_clearing_ndvi: float = 0.6
    # legal-reserve status band (ha)
    reserve_band_ha: float = 0.1
    # grid used for satellite work units and parcel cells
    grid_deg: float = 0.1
    # state envelope used to pre-filter embargoes (lon/lat degrees)
    envelope: tuple = (-61.7, -18.1, -50.1, -7.3)
    # data-quality thresholds
    name_match_explosion: int = 15
    freshness_days: int = 90
    overlap_tolerance_ha: float = 0.5
    # satellite refresh batch size
    refresh_batch_size: int = 1000
    # spatial join cell sizes (degrees): fine for parcel-sized shapes, coarse for biome-sized
    fine_cell_deg: float = 0.1
    coarse_cell_deg: float = 1.0


DEFAULT = Params()

# legal-reserve share of the parcel required by biome (Forest Code, art. 12)
RESERVE_RATE_AMAZON = 0.80
RESERVE_RATE_CERRADO = 0.35
RESERVE_RATE_OTHER = 0.20

# official two-digit state codes and their abbreviations
STATE_CODES = {
    11: "RO", 12: "AC", 13: "AM", 14: "RR", 15: "PA", 16: "AP", 17: "TO",
    21: "MA", 22: "PI", 23: "CE", 24: "RN", 25: "PB", 26: "PE", 27: "AL", 28: "SE", 29: "BA",
    31: "MG", 32: "ES", 33: "RJ", 35: "SP",
    41: "PR", 42: "SC", 43: "RS",
    50: "MS", 51: "MT", 52: "GO", 53: "DF",
}
