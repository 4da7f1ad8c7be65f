"""Find, explain and act on vacant telecom towers with Apache Spark.

The API exported here builds the vacancy report from DataFrames. ``idlemast.plans`` and ``idlemast.streaming``
contain the jobs that run on data directories. Launch them with ``python -m idlemast``.
"""

from idlemast.operators.changes import vacancy_changes
from idlemast.operators.enrich import (
    with_carrier_need,
    with_decommissioning,
    with_financials,
    with_open_deals,
)
from idlemast.operators.proximity import (
    proximity_request,
    radius_join,
    with_live_nearby_carriers,
    with_nearby_carriers,
)
from idlemast.operators.report import ReportInputs, for_display, vacancy_report
from idlemast.operators.vacancy import (
    exclusion_reasons,
    report_sites,
    vacancy_duration,
    vacant_sites,
)
from idlemast.rules import Rules
from idlemast.schemas import MissingColumnsError

__all__ = [
    "MissingColumnsError",
    "ReportInputs",
    "Rules",
    "exclusion_reasons",
    "for_display",
    "proximity_request",
    "radius_join",
    "report_sites",
    "vacancy_changes",
    "vacancy_duration",
    "vacancy_report",
    "vacant_sites",
    "with_carrier_need",
    "with_decommissioning",
    "with_financials",
    "with_live_nearby_carriers",
    "with_nearby_carriers",
    "with_open_deals",
]
