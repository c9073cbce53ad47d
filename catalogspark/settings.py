"""User-configurable run settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

# Euros per unit of each currency, and the standard VAT rate of each country.
EXCHANGE_RATES = {"EUR": 1.0, "USD": 0.922, "GBP": 1.168, "CHF": 1.013}
VAT_RATES = {"FR": 0.20, "DE": 0.19, "GB": 0.20, "US": 0.0}


@dataclass(frozen=True)
class Rates:
    """Exchange and VAT rates. Unlisted currencies default to EUR and countries to `other_vat`."""

    exchange: Mapping[str, float] = field(default_factory=EXCHANGE_RATES.copy)
    vat: Mapping[str, float] = field(default_factory=VAT_RATES.copy)
    other_vat: float = 0.20


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs.

    Attributes:
        out_dir: Directory for outputs, reports and streaming checkpoints. Reuse it to replace
            previous outputs or resume a run. If unset, each run gets a new shared directory.
        inventory_path: Directory of raw inventory CSV files to read instead of `inventory_lines`.
        supplier_path: Directory of raw supplier files to read instead of `catalogue_files`.
        detect_encodings: Detect UTF-16 in supplier CSV files, and fall back to Windows-1252
            instead of Latin-1.
        export_path: Exported catalogue CSV to read instead of `ingredients`.
        use_inventory, use_lookups, use_suppliers: Which sources to include in the catalogue.
        fuzzy_threshold: Minimum similarity ratio for two names to match.
        split_numbers: In `catalogue_build` and `dedup_hybrid`, extract the first valid registry
            number from a field. Otherwise multiple numbers in a field are concatenated.
        empty_is_missing: In the same jobs, treat empty strings as null. Otherwise they count as
            values, so a supplier row with empty columns can displace an inventory row.
        ordered_export: Sort the catalogue's CSV export by registry number. Requires a shuffle.
        max_error_rate: Fraction of invalid rows in a feed above which publication is blocked.
        rates: Exchange and VAT rates.
        band_size: Hashes per LSH band in the approximate structure and name searches. Each extra
            hash cuts false-positive candidate pairs about fivefold and requires 50% more bands.
            Recall is unchanged. Use 5 from 60,000 distinct items, 7 from 1.5 million and
            9 from 40 million.
        lookup_cap: Maximum rows to enrich per run, fewest attempts first; 0 or None means all.
        targets_per_run: Rows to attempt per run of `inventory_enrich_resume`: a count or, if
            below 1, a fraction of the rows with a registry number; 0 or None means all.
        next_batch_size: Number of rows selected for the next capped run; 0 or None means all.
        save_every: Approximate number of rows between enrichment checkpoints.
        fresh: Start from the input tables, ignoring state saved in `out_dir` by previous runs.
        stream_batches: Number of micro-batches used to replay a table as a stream.
        batch_bytes: Maximum input bytes per micro-batch, unless a single file is larger.
    """

    out_dir: str | None = None
    inventory_path: str | None = None
    supplier_path: str | None = None
    detect_encodings: bool = False
    export_path: str | None = None
    use_inventory: bool = True
    use_lookups: bool = True
    use_suppliers: bool = True
    fuzzy_threshold: float = 0.95
    split_numbers: bool = False
    empty_is_missing: bool = False
    ordered_export: bool = False
    max_error_rate: float = 0.10
    rates: Rates = field(default_factory=Rates)
    band_size: int = 4
    lookup_cap: int | None = None
    targets_per_run: float | None = 0.5
    next_batch_size: int | None = 200
    save_every: int = 50_000_000
    fresh: bool = False
    stream_batches: int = 3
    batch_bytes: int = 64 << 30

    def __post_init__(self) -> None:
        if not 0 < self.fuzzy_threshold <= 1:
            raise ValueError("fuzzy_threshold must be above 0 and at most 1")
        for name in ("band_size", "save_every", "stream_batches", "batch_bytes"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("lookup_cap", "targets_per_run", "next_batch_size"):
            if (getattr(self, name) or 0) < 0:
                raise ValueError(f"{name} must not be negative")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed config file, merging its rates over the defaults."""
        rates = dict(config.get("rates") or {})
        rates["exchange"] = EXCHANGE_RATES | rates.get("exchange", {})
        rates["vat"] = VAT_RATES | rates.get("vat", {})
        return cls(**{**config, "rates": Rates(**rates)})


DEFAULTS = Settings()
