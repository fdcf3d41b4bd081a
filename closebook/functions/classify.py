"""Classification rules of CRM deals, as column expressions.

CRM labels compare the way the CRM database does by default: case is ignored and
trailing spaces do not count. Join keys are compared exactly elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.config import LiveConfig


def label_key(col: Column) -> Column:
    """Comparison key of a CRM label: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(col))


def label_in(col: Column, labels: Iterable[str]) -> Column:
    """Null-safe, case- and trailing-space-insensitive membership test."""
    keys = [label.upper().rstrip(" ") for label in labels]
    return F.coalesce(label_key(col).isin(keys), F.lit(False))


def stage_flags(stage: Column, cfg: LiveConfig = LiveConfig()) -> tuple[Column, Column]:
    """(is_closed_won, is_closed_pending) for a CRM stage."""
    return label_in(stage, cfg.won_stages), label_in(stage, cfg.pending_stages)


def enterprise_flag(tier: Column) -> Column:
    """Tier 1 and Tier 2 accounts are Enterprise; anything else, null included, is not."""
    return F.when(label_in(tier, ("Tier 1", "Tier 2")), F.lit("Enterprise")).otherwise(F.lit("Non-Enterprise"))


def segment(nacv: Column, uplift: Column) -> Column:
    """CPI when the deal is a pure price increase, otherwise Core.

    Nulls count as 0. A deal is CPI when its uplift is positive and its NACV is either
    zero or equal to the uplift. Native amounts are compared, before conversion.
    """
    n = F.coalesce(nacv, F.lit(0))
    u = F.coalesce(uplift, F.lit(0))
    return F.when((u > 0) & ((n == 0) | (n == u)), F.lit("CPI")).otherwise(F.lit("Core"))


def fulfillment_channel(via_reseller: Column, lead_source: Column, cfg: LiveConfig = LiveConfig()) -> Column:
    """Reseller programme first, then a partner lead source, otherwise direct."""
    partner = F.coalesce(lead_source.ilike(f"%{cfg.partner_fragment}%"), F.lit(False))
    return (
        F.when(F.coalesce(via_reseller, F.lit(False)), F.lit(cfg.reseller_label))
        .when(partner, F.lit(cfg.partner_label))
        .otherwise(F.lit(cfg.direct_label))
    )


def new_vs_existing(deal_type: Column, cfg: LiveConfig = LiveConfig()) -> Column:
    """New for new-business deals; every other type, null included, is Existing."""
    return F.when(label_in(deal_type, (cfg.new_business_type,)), F.lit("New")).otherwise(F.lit("Existing"))
