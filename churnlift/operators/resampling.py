"""Confidence intervals of the Qini coefficient from random redraws of members.

A redraw takes as many members as a split has, with replacement, and a member
drawn k times brings all its rows k times. Members whose rows carry the same
scores, arms and outcomes are interchangeable, so a redraw only needs the number
of members drawn of each such kind, which follows a multinomial distribution.
The members are counted by kind in Spark; the redraws then run in parallel over
that short table, whatever the number of members.

A score with few distinct values, such as whole days of tenure, has few kinds.
Coarsen a continuous score to quantile ranges first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With 1,000 redraws the interval's ends err by about 2% of its width.
REDRAWS = 1000
REDRAWS_PER_TASK = 50


def member_kinds(scored: DataFrame) -> DataFrame:
    """``split``, the distinct ``rows`` of a member with their number, and how many
    ``members`` have just these. Repeats are counted before a member's rows meet."""
    rows = scored.groupBy("split", "member_id", "score", "outreach", "churn").agg(F.count("*").alias("n"))
    kinds = rows.groupBy("split", "member_id").agg(
        F.array_sort(F.collect_list(F.struct("score", "outreach", "churn", "n"))).alias("rows"))
    return kinds.groupBy("split", "rows").agg(F.count("*").alias("members"))


def redrawn_qini(score: np.ndarray, treated: np.ndarray, kept: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The Qini coefficient for each row of ``weights``, which says how often each
    entry counts; NaN where the coefficient has no value."""
    order = np.argsort(-score, kind="stable")
    starts = np.flatnonzero(np.diff(-score[order], prepend=-np.inf))

    def running(counted: np.ndarray) -> np.ndarray:
        return np.cumsum(np.add.reduceat((weights * counted)[:, order], starts, axis=1), axis=1, dtype=np.float64)

    nt, nc = running(treated), running(1 - treated)
    yt, yc = running(treated * kept), running((1 - treated) * kept)
    curve = yt - yc * np.divide(nt, nc, out=np.zeros_like(nt), where=nc > 0)
    n = nt + nc
    area = (np.diff(n, prepend=0) * (curve + np.hstack([np.zeros((len(n), 1)), curve[:, :-1]])) / 2).sum(axis=1)
    total, last, best, worst = n[:, -1], curve[:, -1], yt[:, -1], yc[:, -1]
    # The ideal order: retained treated members, then all who left, then retained controls.
    ideal = best * best / 2 + (total - best - worst) * best + worst * (best + last) / 2
    chance = total * last / 2
    return np.divide(area - chance, ideal - chance, out=np.full(len(n), np.nan), where=ideal != chance)


def _redraw(seed: int):
    def redraw(key: tuple[str, int], kinds: pd.DataFrame) -> pd.DataFrame:
        split, block = key
        # One order for all tasks, so that a rerun draws the same.
        entries = [[(r["score"], r["outreach"], r["churn"], r["n"]) for r in rows] for rows in kinds["rows"]]
        by_rows = sorted(range(len(entries)), key=entries.__getitem__)
        members = kinds["members"].to_numpy()[by_rows]
        flat = np.array([(at, *entry) for at, kind in enumerate(by_rows) for entry in entries[kind]], dtype=np.float64)
        kind, score, treated, churn, n = flat.T
        random = np.random.default_rng([seed, block, zlib.crc32(split.encode())])
        drawn = random.multinomial(members.sum(), members / members.sum(), size=REDRAWS_PER_TASK)
        qini = redrawn_qini(score, treated, 1 - churn, drawn[:, kind.astype(int)] * n)
        return pd.DataFrame({"split": split, "qini": qini[~np.isnan(qini)]})

    return redraw


def qini_intervals(scored: DataFrame, redraws: int = REDRAWS, seed: int = 7) -> DataFrame:
    """Per split, ``low`` and ``high``: the 2.5% and 97.5% quantiles of the Qini
    coefficient over redraws of the members. Redraws without a coefficient are
    left out; a split that has no others is missing from the result."""
    blocks = F.sequence(F.lit(1), F.lit(max(1, redraws // REDRAWS_PER_TASK)))
    kinds = member_kinds(scored).withColumn("block", F.explode(blocks))
    drawn = kinds.groupBy("split", "block").applyInPandas(_redraw(seed), "split string, qini double")
    return drawn.groupBy("split").agg(F.percentile("qini", F.lit(0.025)).alias("low"),
                                      F.percentile("qini", F.lit(0.975)).alias("high"))
