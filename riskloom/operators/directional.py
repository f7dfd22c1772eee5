"""Points cards whose points move in one expected direction along each feature.

A decline can only be explained if more income never costs points. Ranges are pooled until
their weight of evidence keeps the direction, and features whose coefficient would turn it
around leave the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import binning as bn
from riskloom.operators import encoding as enc
from riskloom.operators.card import PointsCard, Scaling
from riskloom.operators.logit import compress, fit_compressed, stepwise
from riskloom.session import checkpoint_root

RISES, FALLS = "rises", "falls"


@dataclass
class Range:
    """Labelled rows with a value in ``[lo, hi)``; None is an open end."""

    lo: float | None
    hi: float | None
    good: int
    bad: int

    def woe(self, goods: int, bads: int) -> float:
        """Log of the range's share of all bads over its share of all goods; empty cells count half a row."""
        half = 0.5 if not self.good or not self.bad else 0.0
        return math.log((self.bad + half) / bads * goods / (self.good + half))


def pool_ranges(ranges: list[Range], goods: int, bads: int, risk: str) -> tuple[list[Range], list[tuple[Range, float]]]:
    """Join neighbouring ranges until the weight of evidence only ``rises`` or only ``falls``.

    The pair that breaks the direction most is joined first. Returns the ranges left and each
    joined range with the break that it mended.
    """
    ranges, joined, sign = list(ranges), [], 1 if risk == RISES else -1
    while True:
        woe = [r.woe(goods, bads) for r in ranges]
        breaks = [(sign * (a - b), -i) for i, (a, b) in enumerate(zip(woe, woe[1:]))]
        worst, at = max(breaks, default=(0.0, 0))
        if worst <= 0:
            return ranges, joined
        a, b = ranges[-at:-at + 2]
        both = Range(a.lo, b.hi, a.good + b.good, a.bad + b.bad)
        ranges[-at:-at + 2] = [both]
        joined.append((both, worst))


def _pooled_bins(rows: DataFrame, directions: dict[str, str], specials: dict, y: str, bins: int) -> tuple[bn.Bins, dict, list]:
    fine = bn.bin_quantile(rows, list(directions), bins, specials)
    counts = {(r["feature"], r["bin_id"]): (r["good"], r["bad"]) for r in enc.bin_stats(rows, fine, y).collect()}
    pooled, woe, log = {}, {}, []
    for feature, risk in directions.items():
        own = {b: c for (f, b), c in counts.items() if f == feature}
        goods, bads = (sum(c[i] for c in own.values()) for i in (0, 1))
        ranges = [Range(lo, hi, *own[b]) for b, lo, hi in fine[feature].range_bins() if b in own]
        if ranges:  # the outer ends stay open, and gaps between the ranges close
            ranges = [replace(r, lo=None if i == 0 else r.lo, hi=ranges[i + 1].lo if i + 1 < len(ranges) else None) for i, r in enumerate(ranges)]
        ranges, joined = pool_ranges(ranges, goods, bads, risk)
        log += [dict(step="pool", feature=feature, decision="join", reason=f"risk {risk} along [{r.lo}, {r.hi})", value=gap) for r, gap in joined]
        pooled[feature] = replace(fine[feature], cuts=[r.lo for r in ranges[1:]])
        woe[feature] = {i: r.woe(goods, bads) for i, r in enumerate(ranges)}
        woe[feature] |= {b: Range(None, None, *c).woe(goods, bads) for b, c in own.items() if b < 0}
    return pooled, woe, log


def fit_directional_card(rows: DataFrame, directions: dict[str, str], specials: dict, y: str = "bad", bins: int = 10) -> tuple[PointsCard, list[dict]]:
    """Fit a card on labelled ``rows``; ``directions`` says for each candidate how risk runs along its values.

    Each feature starts with up to ``bins`` equal shares of the rows, pooled by
    :func:`pool_ranges`; missing and special values keep bins of their own, free of direction.
    From the model with all candidates the feature whose removal lowers AIC most is dropped
    until no removal does; a feature with a negative coefficient, which would turn its
    direction around, is dropped too. Returns the card and the log of joined ranges and
    dropped features. Rows of one class alone raise ``ValueError``.
    """
    pooled, woe, log = _pooled_bins(rows, directions, specials, y, bins)
    encoded = compress(rows.select(y, *[enc.woe_expr(pooled, woe, f).alias(f) for f in directions]), list(directions), y)
    checkpoint_root(rows.sparkSession)
    encoded = encoded.checkpoint()
    kept = list(directions)
    while True:
        steps, fit = stepwise(encoded, kept, y, direction="backward", counted=True)
        log += [dict(step="aic", feature=s["feature"], decision="drop", reason="AIC is lower without it", value=s["aic"]) for s in steps]
        kept = [f for f in kept if f in fit.features]
        turned = min(((c, f) for f, c in fit.coefficients().items() if c < 0), default=None)
        if turned is None:
            break
        kept.remove(turned[1])
        log.append(dict(step="direction", feature=turned[1], decision="drop", reason="its points would run the other way", value=turned[0]))
    fit = fit_compressed(encoded, kept, y, near=fit)
    log += [dict(step="fit", feature=f, decision="keep", reason=None, value=c) for f, c in fit.coefficients().items()]
    return PointsCard({f: pooled[f] for f in kept}, {f: woe[f] for f in kept}, fit.coefficients(), fit.intercept, Scaling()), log
