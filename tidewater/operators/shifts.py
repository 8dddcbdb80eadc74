"""Days on which a rule's failure rate shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME = 1e-6


def _costs(results: np.ndarray, failed: np.ndarray) -> np.ndarray:
    """The cost of a segment from day i up to day j (excluded), at [i, j]; infinite if empty."""
    n, f = (np.concatenate(([0], np.cumsum(v))).astype(np.float64) for v in (results, failed))
    n, f = n[None, :] - n[:, None], f[None, :] - f[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = [np.where(part > 0, part * np.log(part / n), 0) for part in (f, n - f)]
    return np.where(n > 0, -2 * (terms[0] + terms[1]), np.inf)


def cheapest_cuts(results: np.ndarray, failed: np.ndarray, penalty: float = 20) -> list[int]:
    """Where to cut a series of days so that constant failure rates fit best, each further segment costing ``penalty``.

    Of splits that cost the same, the one with the fewest segments wins, then
    the one whose first differing cut is earlier.
    """
    cost, days = _costs(results, failed), len(results)
    # rest[k][i]: the least cost of the days from i on in k + 1 segments.
    rest = [cost[:, days].copy()]
    best = rest[0][0]
    while penalty * len(rest) <= best + SAME and len(rest) < days:
        rest.append((cost + rest[-1][None, :]).min(axis=1) + penalty)
        best = min(best, rest[-1][0])
    left = next(k for k, r in enumerate(rest) if r[0] <= best + SAME)
    cuts, at, spent = [], 0, 0.0
    while left:
        left -= 1
        total = spent + cost[at] + penalty + rest[left]
        cut = int(np.flatnonzero(total <= best + SAME)[0])
        spent, at = spent + cost[at, cut] + penalty, cut
        cuts.append(cut)
    return cuts


def rate_shifts(results: DataFrame, penalty: float = 20) -> DataFrame:
    """The shifts of every rule: ``shifted_on`` and the failure rates before and after it.

    ``results`` has ``suite_name``, ``rule_id``, ``run_id``, ``run_at`` and
    ``success``. They are counted by day first, so a group holds one row per day.
    """
    rule = ["suite_name", "rule_id"]
    days = results.select(*rule, "run_id", "run_at", "success").distinct().where("success IS NOT NULL").groupBy(
        *rule, F.to_date("run_at").alias("day")).agg(F.count("*").alias("results"), F.count_if(~F.col("success")).alias("failed"))

    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day")
        n, f = group["results"].to_numpy(), group["failed"].to_numpy()
        cuts = cheapest_cuts(n, f, penalty)
        bounds = [0, *cuts, len(group)]
        rates = [f[a:b].sum() / n[a:b].sum() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pd.DataFrame({"suite_name": group["suite_name"].iloc[0], "rule_id": group["rule_id"].iloc[0],
                             "shifted_on": group["day"].to_numpy()[cuts], "rate_before": rates[:-1], "rate_after": rates[1:]})

    return days.groupBy(*rule).applyInPandas(
        find, "suite_name STRING, rule_id BIGINT, shifted_on DATE, rate_before DOUBLE, rate_after DOUBLE")
