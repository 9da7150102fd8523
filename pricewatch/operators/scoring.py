"""Scoring requests: validation, featurization, prediction, confidence, warnings and summaries.

Scoring is one shuffle-free projection: the fitted encoder and model are
literals inside Column expressions, so a request scores the same alone, in
a batch of any size, or in a stream.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions.expressions import rule_list
from pricewatch.operators.features import FeatureEncoder
from pricewatch.operators.model import LinearModel


def field_checks(rules=config.REQUEST_RULES) -> list[tuple[str, Column]]:
    """(field, failure condition) per request rule; null fails unless the field is nullable."""
    out = []
    for name, kind, spec, nullable in rules:
        c = F.col(name)
        if kind == "range":
            ok = c.between(F.lit(spec[0]), F.lit(spec[1])) & ~F.isnan(c.cast("double"))
        else:
            ok = c.isin(list(spec))
        ok = F.coalesce(ok, F.lit(False))
        fail = ~ok if not nullable else (c.isNotNull() & ~ok)
        out.append((name, fail))
    return out


def request_errors(rules=config.REQUEST_RULES) -> Column:
    """Names of the failed fields in rule order; empty when the request is valid."""
    return rule_list(field_checks(rules))


def validate_requests(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["request_id"]
    errors = request_errors()
    return requests.select(*keep, (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def input_warnings(as_of_year: int = config.AS_OF_YEAR, max_age: int = 30, max_accidents: int = 5,
                   luxury_age: int = 20) -> Column:
    age = F.lit(as_of_year) - F.col("make_year")
    return rule_list([("old_car", age > max_age), ("many_accidents", F.col("accidents_reported") > max_accidents),
                      ("old_luxury", F.col("brand").isin(config.LUXURY_BRANDS) & (age > luxury_age))])


def confidence(predicted: Column, as_of_year: int = config.AS_OF_YEAR) -> Column:
    """Heuristic confidence in [0.1, 0.95], 3 decimals, from age, brand, accidents and the prediction."""
    age = F.lit(as_of_year) - F.col("make_year")
    score = (F.lit(0.8)
             + F.when(age <= 5, 0.1).when(age > 20, -0.2).otherwise(0.0)
             + F.when(F.col("brand").isin(config.RELIABLE_BRANDS), 0.05).otherwise(0.0)
             + F.when(F.col("accidents_reported") == 0, 0.05).when(F.col("accidents_reported") > 3, -0.1).otherwise(0.0)
             + F.when((predicted < 1000) | (predicted > 100000), -0.1).otherwise(0.0))
    clamped = F.when(score < 0.1, F.lit(0.1)).when(score > 0.95, F.lit(0.95)).otherwise(score)
    return F.round(clamped, 3)


def summary_text() -> Column:
    """'<brand> <make_year> (<color>)', null when any part is null."""
    return F.concat(F.col("brand"), F.lit(" "), F.col("make_year").cast("string"), F.lit(" ("), F.col("color"),
                    F.lit(")"))


@dataclass
class Scorer:
    """The fitted pieces that turn a raw request into a price: encoder, fill values and model."""

    encoder: FeatureEncoder
    model: LinearModel
    fill: dict

    def featurize(self, df: DataFrame, passthrough: list[str]) -> DataFrame:
        filled = df
        for c, v in self.fill.items():
            filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
        return filled.select(*passthrough, *self.encoder.feature_columns())

    def prediction(self) -> Column:
        return self.model.prediction()

    def to_json(self) -> str:
        return json.dumps({"encoder": json.loads(self.encoder.to_json()), "model": json.loads(self.model.to_json()),
                           "fill": self.fill})

    @classmethod
    def from_json(cls, text: str) -> "Scorer":
        d = json.loads(text)
        return cls(FeatureEncoder(**d["encoder"]), LinearModel(**d["model"]), d["fill"])


def predict_requests(requests: DataFrame, scorer: Scorer, keep: list[str]) -> DataFrame:
    """Add validity, errors, warnings and the raw model prediction to each request, in one projection.

    Invalid rows keep a null prediction; they are never dropped.
    """
    fill_exprs = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in scorer.fill.items()}
    base = requests.select("*", request_errors().alias("errors"))
    filled = base.select(*[fill_exprs.get(c, F.col(c)).alias(c) if c in fill_exprs else F.col(c)
                           for c in base.columns],
                         *[F.col(c).alias(f"_raw_{c}") for c in fill_exprs])
    feats = scorer.encoder.feature_columns()
    named = filled.select("*", *[f.alias(f"_f_{i}") for i, f in enumerate(feats)])
    a, b = scorer.model.effective_coefficients()
    pred = F.lit(float(a))
    for i, name in enumerate(scorer.encoder.feature_names):
        pred = pred + F.lit(float(b[scorer.model.features.index(name)])) * F.col(f"_f_{i}").cast("double")
    valid = F.size("errors") == 0
    out = named.select(*[F.col(f"_raw_{c}").alias(c) if c in fill_exprs else F.col(c) for c in requests.columns],
                       "errors", valid.alias("valid"),
                       F.when(valid, pred).alias("raw_prediction"))
    return out.select(*keep, *[c for c in requests.columns if c not in keep], "errors", "valid", "raw_prediction")


def score_requests(requests: DataFrame, scorer: Scorer, keep: list[str], round_price: bool = True) -> DataFrame:
    """Status, errors, warnings, price, confidence and summary for every request row."""
    p = predict_requests(requests, scorer, keep)
    price = F.round(F.col("raw_prediction"), 2) if round_price else F.col("raw_prediction")
    warn = F.when(F.col("valid"), input_warnings()).otherwise(F.array().cast("array<string>"))
    status = F.when(~F.col("valid"), F.lit("error")).when(F.size(warn) > 0, F.lit("warning")).otherwise(F.lit("valid"))
    return p.select(*keep, status.alias("status"), "errors", warn.alias("warnings"),
                    price.alias("predicted_price"),
                    F.when(F.col("valid"), confidence(price)).otherwise(F.lit(0.0)).alias("confidence"),
                    summary_text().alias("summary"))


def price_insights(scored: DataFrame, as_of_year: int = config.AS_OF_YEAR) -> DataFrame:
    age = F.lit(as_of_year) - F.col("make_year")
    band = F.when(age <= 3, "new").when(age <= 7, "optimal").otherwise("older")
    brand_class = (F.when(F.col("brand").isin("BMW", "Volkswagen", "Tesla"), "luxury")
                   .when(F.col("brand").isin("Honda", "Toyota"), "reliable"))
    fuel = F.when(F.col("fuel_type") == "Electric", "electric").when(F.col("fuel_type") == "Diesel", "diesel")
    p = F.col("predicted_price")
    return scored.select("request_id", band.alias("age_band"), brand_class.alias("brand_class"),
                         fuel.alias("fuel_note"), p, (F.lit(0.9) * p).alias("price_low"),
                         (F.lit(1.1) * p).alias("price_high"))


def brand_ranges(listings: DataFrame) -> DataFrame:
    return listings.groupBy("brand").agg(F.min("price_usd").alias("brand_min"), F.max("price_usd").alias("brand_max"))


def market_comparison(scored: DataFrame, ranges: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """Place each prediction against its brand's observed price range.

    The range table has one row per brand; it is broadcast only when its
    measured size is under the limit.
    """
    n = ranges.count()
    r = F.broadcast(ranges) if n <= broadcast_limit else ranges
    p = F.col("predicted_price")
    pos = (F.when(F.col("brand_min").isNull(), F.lit(None)).when(p < F.col("brand_min"), "below")
           .when(p > F.col("brand_max"), "above").otherwise("within"))
    return scored.join(r, "brand", "left").select("request_id", "brand", p, "brand_min", "brand_max",
                                                  pos.alias("position"))
