"""Site configuration: the ids and names specific to each hospital group."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

# Fixed run times used by the built-in queries to replay a nightly load and a backfill.
NIGHTLY_RUN_TIME = datetime(2024, 6, 11, 23, 50)
BACKFILL_RUN_TIME = datetime(2024, 7, 1, 6, 0)


@dataclass(frozen=True)
class SiteConfig:
    """Configuration for a hospital group.

    Attributes:
        aging_metric_id: id of aged receivables in the metric table.
        denial_metric_id: id of denied amounts in the metric table.
        multi_practice_providers: providers who work for several practices at once. Their practice
            is resolved from the department on each charge.
        billing_source: source system code for denials, used as the prefix of their ids.
        census_source: source system code for the beds included in the census.
        hospital_names: hospital names. A unit maps to the first one that is a substring of its name.
        staffed_hospitals: discharge locations whose patient movements count towards staffing.
        emergency_pattern: LIKE pattern for departments whose arrivals count as emergency workload.
        transfer_excluded_pattern: LIKE pattern for departments whose transfers are excluded from ward workload.
        gastro_pattern: LIKE pattern for departments whose arrivals count as endoscopy workload.
        gastro_excluded_pattern: LIKE pattern for departments excluded from ``gastro_pattern``.
        imaging_since: earliest service date on which imaging charges count towards staffing.
    """

    aging_metric_id: int = 11
    denial_metric_id: int = 12
    multi_practice_providers: tuple[str, ...] = ("1~7001", "5~7002", "1~7003", "5~7004")
    billing_source: int = 5
    census_source: int = 7
    hospital_names: tuple[str, ...] = ("ALDER", "BIRCH", "CEDAR", "DUNE")
    staffed_hospitals: tuple[str, ...] = ("5~100", "5~200", "5~300")
    emergency_pattern: str = "%emergency"
    transfer_excluded_pattern: str = "%emergency%"
    gastro_pattern: str = "%end%"
    gastro_excluded_pattern: str = "%alder%"
    imaging_since: date = date(2023, 1, 1)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> SiteConfig:
        """Build a config from parsed settings, such as a TOML table. Missing keys use their defaults."""
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in settings.items()
            }
        )


DEFAULT_SITE = SiteConfig()
