"""What a rental should cost, learned from the other listings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rentscope.functions.columns import flag_to_double
from rentscope.plans.detail_tables import latest_documents
from rentscope.plans.listings import HUF, RENT, area_size, first_price
from rentscope.session import checkpointed

# Features and log rents are kept as whole numbers of this fraction.  Their sums are then
# exact, so taking a listing's own part out of a sum leaves no trace of it.
SCALE = 10_000
FEATURES = 5
# Weight of the general estimate against a district's own listings, as a number of listings.
DISTRICT_PRIOR = 3.0


def current_rents(spark: SparkSession, base: str) -> DataFrame:
    """Current rental listings whose first price is a positive HUF amount, with the document."""
    p = first_price()
    d = latest_documents(spark, base, ("type", "locationId", "prices", "property.areaSize", "property.roomCount"))
    return d.filter((F.col("doc.type") == RENT) & (p["currency"] == HUF) & (p["amount"] > 0)).select(
        F.col("doc_id").alias("id"), F.col("doc.locationId").alias("location_id"), p["amount"].alias("amount"), "doc"
    )


def _scaled(c: Column) -> Column:
    return F.round(c * SCALE).cast("bigint")


def _measure(value: Column, most: float) -> tuple[Column, Column]:
    """The logarithm of a measure and a mark for listings without a usable one."""
    usable = F.coalesce((value > 0) & (value <= most), F.lit(False))
    return _scaled(F.when(usable, F.log1p(value)).otherwise(0.0)), _scaled(F.when(usable, 0.0).otherwise(1.0))


def _products() -> list[Column]:
    """Per listing, every product that the sums of the regression are made of: of each two
    features, then of each feature and the log rent.  Decimals, because the sums must be exact."""
    x, y = F.col("x"), F.col("y")
    pairs = [x[i] * x[j] for i in range(FEATURES) for j in range(i, FEATURES)]
    return [c.cast("decimal(20,0)") for c in pairs + [x[i] * y for i in range(FEATURES)]]


@F.pandas_udf(DoubleType())
def _estimate(moments: pd.Series, x: pd.Series, district: pd.Series) -> pd.Series:
    """Log rent from sums over the other listings, and over those of the same district:
    a least-squares fit plus how far the district's rents lie above it, drawn to zero where
    the district has few.  ``district`` holds the sums of features, of log rents and the count."""
    m, x, d = (np.array(c.tolist(), dtype=float).reshape(len(c), -1) for c in (moments, x, district))
    upper = np.triu_indices(FEATURES)
    a = np.zeros((len(m), FEATURES, FEATURES))
    a[:, upper[0], upper[1]] = a[:, upper[1], upper[0]] = m[:, : len(upper[0])] / SCALE**2
    # One listing's worth of doubt about every slope keeps features without variety solvable.
    a[:, range(1, FEATURES), range(1, FEATURES)] += 1.0
    fit = np.linalg.solve(a, m[:, len(upper[0]) :, None] / SCALE**2)[:, :, 0]
    above = (d[:, FEATURES] - (fit * d[:, :FEATURES]).sum(1)) / SCALE / (d[:, -1] + DISTRICT_PRIOR)
    return pd.Series((fit * x).sum(1) / SCALE + above)


def expected_rents(spark: SparkSession, base: str) -> DataFrame:
    """Per current rental its asking amount, what the other listings let expect, and the ratio.

    A regression of the log rent on floor area and rooms, corrected by district.  It is fitted
    anew for every listing without that listing, by taking its part out of sums over all:
    one row of sums in total and one per district.  ``expected_rent`` is null only where
    there is no other listing to learn from.
    """
    area, no_area = _measure(area_size(), 1e6)
    rooms, no_rooms = _measure(flag_to_double(F.col("doc.property.roomCount")), 1e3)
    rows = checkpointed(
        current_rents(spark, base).select(
            "id",
            "location_id",
            "amount",
            F.array(F.lit(SCALE).cast("bigint"), area, no_area, rooms, no_rooms).alias("x"),
            _scaled(F.log(F.col("amount"))).alias("y"),
        )
    )
    products = _products()
    total = rows.agg(F.count("*"), *[F.sum(c) for c in products]).first()  # one row of sums
    others = F.array(*[(F.lit(t).cast("decimal(38,0)") - c).cast("double") for t, c in zip(total[1:], products)])

    parts = [F.col("x")[i] for i in range(FEATURES)] + [F.col("y"), F.lit(1)]
    parts = [c.cast("decimal(20,0)") for c in parts]
    districts = rows.filter("location_id is not null").groupBy("location_id").agg(
        F.array(*[F.sum(c) for c in parts]).alias("district")
    )
    neighbours = F.array(
        *[F.coalesce(F.col("district")[i] - c, F.lit(0)).cast("double") for i, c in enumerate(parts)]
    )
    guess = F.exp(_estimate(others, F.col("x").cast("array<double>"), neighbours)) if total[0] > 1 else F.lit(None).cast("double")
    return (
        rows.join(districts, "location_id", "left")
        .select("id", "amount", guess.alias("expected_rent"))
        .withColumn("ratio", F.col("amount") / F.col("expected_rent"))
    )
