"""The nine advertising KPIs and the three rule sets that define them.

Conditions on one event row::

    REQ = requestmode = 1
    BID = iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0
    WIN = iseffective = 1 AND isbilling = 1 AND iswin = 1

A NULL input makes a condition false.  The rule sets differ only in a few
KPIs:

================  ==========================  ================  ===========================
KPI               independent (default)       exclusive         narrow
================  ==========================  ================  ===========================
rawReq            REQ, processnode >= 1       same              REQ, processnode in (1,2,3)
effReq            REQ, processnode >= 2       same              REQ, processnode in (2,3)
adReq             REQ, processnode = 3        same              same
rtbReq            BID                         same              same
winReq            WIN                         WIN, not BID      WIN, not BID
adShow            requestmode 2, effective    same              same
adClick           requestmode 3, effective    same              same
adCost            winprice/1000 on WIN        same              on WIN, not BID
adPayment         adpayment/1000 on WIN       same              on WIN, not BID
================  ==========================  ================  ===========================

``independent`` is what the SQL reports compute and counts a bid that wins
as both a bid and a win.  ``exclusive`` is the row-oriented report, where a
win that also bid is not counted as a win (its money still counts).
``narrow`` is a third, stricter reading of the funnel stages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schema import AMOUNT_KPIS, COUNT_KPIS

RULE_SETS = ("independent", "exclusive", "narrow")

# Columns the KPI expressions read; a KPI report needs only these (plus keys).
KPI_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


def _true(cond: Column) -> Column:
    """NULL-safe truth: a NULL condition counts as false."""
    return F.coalesce(cond, F.lit(False))


def req() -> Column:
    """REQ: the row is an ad request."""
    return _true(F.col("requestmode") == 1)


def bid() -> Column:
    """BID: a valid, billable bid on an ad order."""
    return _true((F.col("iseffective") == 1) & (F.col("isbilling") == 1)
                 & (F.col("isbid") == 1) & (F.col("adorderid") != 0))


def win() -> Column:
    """WIN: a valid, billable won auction."""
    return _true((F.col("iseffective") == 1) & (F.col("isbilling") == 1)
                 & (F.col("iswin") == 1))


def kpi_conditions(rules: str = "independent") -> dict[str, Column]:
    """One boolean Column per KPI: whether a row counts toward it.

    For the two amount KPIs the condition says whether the row's amount is
    added.
    """
    if rules not in RULE_SETS:
        raise ValueError(f"unknown KPI rule set {rules!r}; expected one of {RULE_SETS}")
    node = F.col("processnode")
    mode = F.col("requestmode")
    effective = _true(F.col("iseffective") == 1)
    is_req, is_bid, is_win = req(), bid(), win()
    win_not_bid = is_win & ~is_bid
    if rules == "narrow":
        raw = is_req & _true(node.isin(1, 2, 3))
        eff = is_req & _true(node.isin(2, 3))
    else:
        raw = is_req & _true(node >= 1)
        eff = is_req & _true(node >= 2)
    conds = {
        "rawReq": raw,
        "effReq": eff,
        "adReq": is_req & _true(node == 3),
        "rtbReq": is_bid,
        "winReq": is_win if rules == "independent" else win_not_bid,
        "adShow": effective & _true(mode == 2),
        "adClick": effective & _true(mode == 3),
    }
    money = win_not_bid if rules == "narrow" else is_win
    conds["adCost"] = money
    conds["adPayment"] = money
    return conds


_AMOUNT_SOURCE = {"adCost": "winprice", "adPayment": "adpayment"}


def kpi_aggregates(rules: str = "independent") -> list[Column]:
    """Aggregate expressions for the nine KPIs, named in report order.

    Counts are ``bigint``.  Amounts are summed as the raw per-mille values
    (whole numbers, so the sum is exact in any order) and divided by 1000
    once at the end; a NULL amount counts as 0.
    """
    conds = kpi_conditions(rules)
    aggs = [F.count_if(conds[name]).alias(name) for name in COUNT_KPIS]
    for name in AMOUNT_KPIS:
        amount = F.coalesce(F.col(_AMOUNT_SOURCE[name]), F.lit(0.0))
        total = F.sum(F.when(conds[name], amount).otherwise(F.lit(0.0)))
        aggs.append((F.coalesce(total, F.lit(0.0)) / 1000.0).alias(name))
    return aggs


def kpi_row_values(rules: str = "independent") -> list[Column]:
    """One event row's contribution to each KPI: 0/1 ints and two amounts."""
    conds = kpi_conditions(rules)
    cols = [F.when(conds[name], 1).otherwise(0).alias(name) for name in COUNT_KPIS]
    for name in AMOUNT_KPIS:
        amount = F.coalesce(F.col(_AMOUNT_SOURCE[name]), F.lit(0.0))
        cols.append(F.when(conds[name], amount / 1000.0).otherwise(F.lit(0.0)).alias(name))
    return cols


# Two-phase reports (aggregate, then join or re-key, then aggregate again)
# carry the amounts as raw per-mille sums and divide only when finishing, so
# that the result equals a one-phase report exactly.
RAW_AMOUNT = {"adCost": "adCost_milli", "adPayment": "adPayment_milli"}
PARTIAL_COLUMNS = COUNT_KPIS + [RAW_AMOUNT[n] for n in AMOUNT_KPIS]


def kpi_partial_aggregates(rules: str = "independent") -> list[Column]:
    """The seven counts plus the two undivided amount sums."""
    conds = kpi_conditions(rules)
    aggs = [F.count_if(conds[name]).alias(name) for name in COUNT_KPIS]
    for name in AMOUNT_KPIS:
        amount = F.coalesce(F.col(_AMOUNT_SOURCE[name]), F.lit(0.0))
        aggs.append(F.sum(F.when(conds[name], amount).otherwise(F.lit(0.0)))
                    .alias(RAW_AMOUNT[name]))
    return aggs


def kpi_merge_aggregates() -> list[Column]:
    """Add up partial KPI rows (counts and undivided amounts)."""
    return [F.sum(c).alias(c) for c in PARTIAL_COLUMNS]


def kpi_finish_columns() -> list[Column]:
    """Turn partial KPI columns into the nine report columns."""
    cols = [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in COUNT_KPIS]
    for name in AMOUNT_KPIS:
        cols.append((F.coalesce(F.col(RAW_AMOUNT[name]), F.lit(0.0)) / 1000.0).alias(name))
    return cols
