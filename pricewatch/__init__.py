"""pricewatch: Spark-native operators for the lifecycle of a tabular price model.

The library profiles, validates and cleans listing tables, engineers and
selects features, keeps versioned feature tables, trains and explains a
least-squares price model, scores request tables and streams, and monitors
data drift, model quality and serving telemetry.  Every operator is a lazy
DataFrame transformation; only small fitted state (medians, vocabularies,
moment matrices, coefficients) ever reaches the Spark driver.
"""

__version__ = "0.1.0"
