"""Presets for the used-car price domain.

Operators take column names, levels and thresholds as parameters; the values
below are the defaults the listing, request and telemetry tables use.
"""

from __future__ import annotations

# As-of year for car age and request validation.
AS_OF_YEAR = 2025

# The twelve attribute columns every listing table must carry.
REQUIRED_ATTRIBUTES = [
    "price_usd", "make_year", "mileage_kmpl", "engine_cc", "fuel_type", "owner_count",
    "brand", "transmission", "color", "insurance_valid", "service_history",
    "accidents_reported",
]

LABEL = "price_usd"
KEY = "listing_id"
EVENT_TIME = "listed_at"

# Numeric attributes, in the order cleaning imputes and filters them.
NUMERIC_ATTRIBUTES = [
    "price_usd", "make_year", "mileage_kmpl", "engine_cc", "owner_count", "accidents_reported",
]

# Text attributes imputed with their mode.
TEXT_ATTRIBUTES = ["fuel_type", "brand", "transmission", "color", "insurance_valid", "service_history"]

# Text attributes that are one-hot encoded.
ONE_HOT_SOURCES = ["fuel_type", "transmission", "insurance_valid", "brand", "color"]

# Allowed values of the categorical request fields (also the one-hot levels).
FUEL_TYPES = ["Petrol", "Diesel", "Electric"]
BRANDS = ["Toyota", "Honda", "Ford", "Hyundai", "Chevrolet", "Volkswagen", "Nissan", "Kia", "BMW", "Tesla"]
TRANSMISSIONS = ["Automatic", "Manual"]
COLORS = ["Black", "Blue", "Gray", "Red", "Silver", "White"]
INSURANCE_VALUES = ["Yes", "No"]

# Ordinal encoding of service history; aliases of the top level map to 2.
SERVICE_LEVELS = {"None": 0, "Partial": 1, "Full": 2, "Complete": 2, "Full Service History": 2}
SERVICE_DEFAULT = 0

# Business rules applied by cleaning: price >= 0, year in [1900, as-of], accidents >= 0.
MIN_MAKE_YEAR = 1900

# Interquartile-range multiplier of the outlier filter.
IQR_FACTOR = 1.5

# Scoring request ranges (inclusive) and enums, in the order errors are reported.
REQUEST_RULES = [
    ("make_year", "range", (1900, 2024), False),
    ("mileage_kmpl", "range", (0, 100000), True),
    ("engine_cc", "range", (0, 100000), False),
    ("fuel_type", "enum", FUEL_TYPES, False),
    ("owner_count", "range", (0, 100), False),
    ("brand", "enum", BRANDS, False),
    ("transmission", "enum", TRANSMISSIONS, False),
    ("color", "enum", COLORS, False),
    ("insurance_valid", "enum", INSURANCE_VALUES, False),
    ("accidents_reported", "range", (0, 10), False),
]

# Confidence heuristic brands and luxury brands for input warnings and insights.
RELIABLE_BRANDS = ["Honda", "Toyota", "Ford", "Chevrolet"]
LUXURY_BRANDS = ["Tesla", "BMW", "Volkswagen"]

# Drift: cut-off between the training period and recent listings.
DRIFT_CUTOFF = "2024-10-01"
DATASET_DRIFT_SHARE = 0.3
P_VALUE_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
SMALL_REFERENCE_ROWS = 1000

# Upper bounds of the service histograms (latency seconds, price thousands,
# confidence, batch size).
LATENCY_BOUNDS = [0.001, 0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10]
PRICE_BOUNDS = [1, 5, 10, 15, 20, 25, 30, 40, 50, 75, 100]
CONFIDENCE_BOUNDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1]
BATCH_SIZE_BOUNDS = [1, 5, 10, 25, 50, 100, 250, 500, 1000]
