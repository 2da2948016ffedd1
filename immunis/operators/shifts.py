"""Days on which a site's share of all vaccinations shifted for good.

A site's days are cut into periods with one share each. A further cut must explain the
site's counts so much better that it is worth its price, which grows with the number of
days. Shares, not counts, are compared, so weekends and seasons that all sites have in
common are no shift.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAME = 1e-9


def best_cuts(own: np.ndarray, all_sites: np.ndarray) -> list[int]:
    """Days that begin a new period, so that the periods' cost and the price of the cuts are least in total.

    Of equally good ways the one with fewer cuts, then with earlier cuts is taken.
    """
    days = len(own)
    price = 2 * np.log(days)
    sums = [np.r_[0, np.cumsum(values)].astype(float) for values in (own, all_sites)]

    def costs(first: int) -> np.ndarray:
        """Costs of the periods from day ``first`` to each later end."""
        count, total = (x[first + 1 :] - x[first] for x in sums)
        return np.where(count > 0, -2 * count * np.log(np.maximum(count, 1) / np.maximum(total, 1)), 0)

    # From the last day backwards: the least total of the days from here on, its cuts, and the next cut.
    total, cuts, following = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.full(days + 1, days)
    for first in range(days - 1, -1, -1):
        after = np.arange(first + 1, days + 1)
        is_cut = after < days
        options = costs(first) + total[after] + price * is_cut
        number = cuts[after] + is_cut
        good = np.flatnonzero(options <= options.min() + _SAME)
        chosen = good[np.lexsort((after[good], number[good]))[0]]
        total[first], cuts[first], following[first] = options[chosen], number[chosen], after[chosen]
    found, at = [], int(following[0])
    while at < days:
        found.append(at)
        at = int(following[at])
    return found


def site_volume_changes(fact: DataFrame) -> DataFrame:
    """Each lasting shift of a site's share of all vaccinations: the first day, and the shares before and after.

    Only counts per site and day leave the first step. A site is judged in one task,
    which holds one number for each day of the data.
    """
    counts = fact.groupBy("site_code", F.to_date("vaccination_datetime").alias("day")).agg(F.count(F.lit(1)).alias("own"))
    days = counts.groupBy("day").agg(F.sum("own").alias("all_sites")).orderBy("day").toPandas()  # one row for each day
    shared = fact.sparkSession.sparkContext.broadcast(days)

    def judge(site: pd.DataFrame) -> pd.DataFrame:
        days = shared.value
        own = days["day"].map(site.set_index("day")["own"]).fillna(0).to_numpy()
        total = days["all_sites"].to_numpy()
        edges = [0, *best_cuts(own, total), len(days)]
        shares = [own[a:b].sum() / total[a:b].sum() for a, b in zip(edges, edges[1:])]
        changed = pd.Series([days["day"].iloc[x] for x in edges[1:-1]], dtype=object)
        return pd.DataFrame({
            "site_code": pd.Series([site["site_code"].iloc[0]] * len(changed), dtype=object), "changed_on": changed,
            "share_before": shares[:-1], "share_after": shares[1:]})

    return counts.groupBy("site_code").applyInPandas(
        judge, "site_code string, changed_on date, share_before double, share_after double")
