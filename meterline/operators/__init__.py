"""DataFrame -> DataFrame transformations over trips."""

from meterline.operators.cleaning import (
    DEFAULT_BOUNDS,
    TripBounds,
    cleaning_audit,
    filter_valid_trips,
    is_plausible,
    parse_trip_times,
    prepare_trips,
    with_calendar_parts,
    with_duration,
    with_duration_classes,
    with_haversine,
    with_hour_category,
    with_trip_features,
    with_weekend_flag,
)
from meterline.operators.enrich import enrich_trips, with_quadrants, with_weekday_name
from meterline.operators.profiling import (
    category_distribution,
    duration_by_hour,
    duration_by_passengers,
    duration_by_weekday,
    duration_summary,
    trip_quality_audit,
)
from meterline.operators.reports import (
    destination_income,
    hourly_pickups,
    hourly_timeline,
    order_by_weekday,
    route_counts,
    route_income_matrix,
    route_matrix,
    tip_distribution,
    top_by,
    top_routes,
    weekday_hour_pickups,
    weekday_income,
)

__all__ = [
    "DEFAULT_BOUNDS",
    "TripBounds",
    "category_distribution",
    "cleaning_audit",
    "destination_income",
    "duration_by_hour",
    "duration_by_passengers",
    "duration_by_weekday",
    "duration_summary",
    "enrich_trips",
    "filter_valid_trips",
    "hourly_pickups",
    "hourly_timeline",
    "is_plausible",
    "order_by_weekday",
    "parse_trip_times",
    "prepare_trips",
    "route_counts",
    "route_income_matrix",
    "route_matrix",
    "tip_distribution",
    "top_by",
    "top_routes",
    "trip_quality_audit",
    "weekday_hour_pickups",
    "weekday_income",
    "with_calendar_parts",
    "with_duration",
    "with_duration_classes",
    "with_haversine",
    "with_hour_category",
    "with_quadrants",
    "with_trip_features",
    "with_weekday_name",
    "with_weekend_flag",
]
