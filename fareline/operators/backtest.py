"""Back-tests from every past day: each model is fitted once on a series' first days and forecasts from all later ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import origins as O
from fareline.functions.network import Network
from fareline.operators.forecasters import price_arrays, spread_by_route
from fareline.operators.model_sets import MODELS
from fareline.operators.network import paths
from fareline.operators.sequence import LOOKBACK

ACCURACY_SCHEMA = "route string, model string, horizon_day int, n_forecasts long, mae double, bias double, naive_mae double"
PERIOD = 7


def forecasts_from_origins(prices: np.ndarray, known: int, net: Network, h: int, scaled_on: int | None = None) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Every day from the last known one on as an origin, each model's forecasts from them, and the last week repeated.

    The network's prices are scaled by the first ``scaled_on`` days, by default the known ones.
    """
    origins = np.arange(known - 1, len(prices) - 1)
    arima, hybrid = O.arima_and_hybrid(prices, known, origins, h)
    trained = prices[: scaled_on or known]
    low, high = trained.min(), trained.max()
    scaled = (O.windows(prices, origins, LOOKBACK) - low) / (high - low) if high > low else np.zeros((len(origins), LOOKBACK))
    ahead = low + (high - low) * paths(net, scaled, np.zeros((len(origins), 0)), h)
    return origins, dict(zip(MODELS, (arima, ahead, hybrid))), O.repeated(prices, origins, h, PERIOD)


def accuracy_by_horizon(series: DataFrame, net: Network, h: int = 30, train_percent: int = 70) -> DataFrame:
    """Errors of each series' forecasts by model and days ahead, beside those of the last week repeated.

    ``net`` is the price network, trained on the same first ``train_percent`` of each series' days. Filled days and days
    behind a series' end have no price to compare with and are left out. A series needs ``LOOKBACK`` days to be fitted on.
    """
    def score(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for route, prices, filled in zip(table["route"], table["prices"], table["filled"]):
                prices, observed = np.asarray(prices, float), ~np.asarray(filled, bool)
                known = len(prices) * train_percent // 100
                if known < LOOKBACK:
                    continue
                origins, found, naive = forecasts_from_origins(prices, known, net, h)
                target = origins[:, None] + np.arange(1, h + 1)
                counts = (target < len(prices)) & observed[np.minimum(target, len(prices) - 1)]
                actual = prices[np.minimum(target, len(prices) - 1)]
                n = counts.sum(0)

                def mean(errors: np.ndarray) -> np.ndarray:
                    return np.where(counts, errors, 0.0).sum(0) / np.maximum(n, 1)

                for model, ahead in found.items():
                    rows = pd.DataFrame({"route": route, "model": model, "horizon_day": np.arange(1, h + 1, dtype="int32"), "n_forecasts": n,
                                         "mae": mean(np.abs(actual - ahead)), "bias": mean(actual - ahead), "naive_mae": mean(np.abs(actual - naive))})
                    yield rows[n > 0]

    days = F.array_sort(F.collect_list(F.struct("day", "price", "filled"))).alias("_d")
    whole = series.groupBy("route").agg(days).select("route", F.col("_d.price").alias("prices"), F.col("_d.filled").alias("filled"))
    return spread_by_route(whole).mapInPandas(score, ACCURACY_SCHEMA)


HELD_OUT_SCHEMA = "route string, day date, protocol string, model string, actual_price double, predicted_price double"
ONE_DAY, WHOLE_PERIOD = "one day ahead", "whole period ahead"
BASELINE = "Seasonal Naive"


def held_out_forecasts(series: DataFrame, net: Network, train_percent: int = 70, known_percent: int = 85) -> DataFrame:
    """Forecasts of each series' last days by every model and the last week repeated, under two protocols.

    Each held-out day is forecast from the true prices up to the day before (``one day ahead``), and all of them at once from
    the last known day (``whole period ahead``). Only scores of one protocol can be compared. The models are fitted on the
    first ``known_percent`` of the days, the network on the first ``train_percent``.
    """
    def forecast(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for route, days, prices in zip(table["route"], table["days"], table["prices"]):
                prices = np.asarray(prices, float)
                trained, known = len(prices) * train_percent // 100, len(prices) * known_percent // 100
                if trained < LOOKBACK or known == len(prices):
                    continue
                _, found, naive = forecasts_from_origins(prices, known, net, len(prices) - known, trained)
                for model, ahead in {**found, BASELINE: naive}.items():
                    for protocol, path in ((ONE_DAY, ahead[:, 0]), (WHOLE_PERIOD, ahead[0])):
                        yield pd.DataFrame({"route": route, "day": days[known:], "protocol": protocol, "model": model,
                                            "actual_price": prices[known:], "predicted_price": path})

    return spread_by_route(price_arrays(series)).mapInPandas(forecast, HELD_OUT_SCHEMA)
