"""Business configuration: product catalogue, stage labels, workbook headers.

Everything that names a product, a stage or a workbook column lives here, so a
new product or a renamed header is a configuration change, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Product keys in catalogue order. Each has a sales-led and a price-increase
# (CPI) amount; the two single-column products follow.
PRODUCTS: tuple[str, ...] = (
    "arbor", "bramble", "cobalt", "dune", "ember", "fjord", "garnet", "harbor",
    "iris", "juniper", "kestrel", "lumen", "mosaic", "nimbus", "onyx",
)
SINGLE_PRODUCTS: tuple[str, ...] = ("advisory_services_acv", "support_acv")

# Stage labels that count as closed won and closed pending.
WON_STAGES: tuple[str, ...] = ("Closed Won", "Stage 5 - Closed Won")
PENDING_STAGES: tuple[str, ...] = ("Stage 4 - Closed Pending", "6 - Closed/Pending")
CLOSED_STAGES: tuple[str, ...] = WON_STAGES + PENDING_STAGES

# Workbook header text for each identity and financial field, as finance writes it.
IDENTITY_HEADERS: dict[str, str] = {
    "ucid": "UCID",
    "account_name": "Account Name",
    "uoid": "UOID",
    "opp_id": "CRM Opportunity ID (18)",
    "tier": "Current Segment (Tier)",
    "enterprise_flag": "Enterprise vs. Non",
    "geo": "GEO_ADJ",
    "segment": "Segment",
    "fulfillment_channel": "Fulfillment Channel",
    "new_vs_existing": "New vs. Existing",
    "deal_type": "Type",
    "stage": "Stage",
    "close_date": "Close Date",
    "eom": "EOM",
    "nacv_usd": "NACV (converted)",
    "nacv_uplift_usd": "NACV Uplift (converted)",
    "total_acv_usd": "Total ACV",
}

# Product headers that do not follow the "<Name> Sales Led" / "<Name> CPI" rule.
IRREGULAR_PRODUCT_HEADERS: dict[str, str] = {
    "bramble_sl": "BrambleSales Led",
    "lumen_sl": "Lumen sales led",
    "iris_cpi": "IRIS CPI",
}

SINGLE_HEADERS: dict[str, str] = {
    "advisory_services_acv": "Advisory Services Acv",
    "support_acv": "Support ACV",
}

# Workbook label mappings applied after cleaning.
TIER_LABELS: dict[str, str] = {"Enterprise": "Tier 1/2", "Non-Enterprise": "Tier 3"}
CHANNEL_ERROR_TEXT = "#N/A"
CHANNEL_UNKNOWN = "Unknown"

# Field groups by coercion rule.
TEXT_FIELDS: tuple[str, ...] = (
    "ucid", "account_name", "uoid", "opp_id", "tier", "enterprise_flag", "geo",
    "segment", "fulfillment_channel", "new_vs_existing", "deal_type", "stage",
)
DATE_FIELDS: tuple[str, ...] = ("close_date", "eom")


def product_amount_fields(products: tuple[str, ...] = PRODUCTS) -> list[str]:
    """The paired product columns in catalogue order: p_sl, p_cpi, ..."""
    out: list[str] = []
    for p in products:
        out += [f"{p}_sl", f"{p}_cpi"]
    return out


AMOUNT_FIELDS: tuple[str, ...] = (
    "nacv_usd", "nacv_uplift_usd", *product_amount_fields(), *SINGLE_PRODUCTS, "total_acv_usd",
)
PRODUCT_AMOUNT_FIELDS: tuple[str, ...] = (*product_amount_fields(), *SINGLE_PRODUCTS)


def product_header(field_name: str) -> str:
    """Workbook header for a product amount field such as ``arbor_sl``."""
    if field_name in IRREGULAR_PRODUCT_HEADERS:
        return IRREGULAR_PRODUCT_HEADERS[field_name]
    if field_name in SINGLE_HEADERS:
        return SINGLE_HEADERS[field_name]
    product, kind = field_name.rsplit("_", 1)
    suffix = "Sales Led" if kind == "sl" else "CPI"
    return f"{product.capitalize()} {suffix}"


def field_headers() -> dict[str, str]:
    """Every bookings field read from a workbook, mapped to its header text (49)."""
    out = dict(IDENTITY_HEADERS)
    for f in PRODUCT_AMOUNT_FIELDS:
        out[f] = product_header(f)
    return out


REQUIRED_HEADERS: tuple[str, ...] = tuple(field_headers().values())


@dataclass(frozen=True)
class LiveConfig:
    """Labels and rules of the CRM (live) build.

    ``reseller_label`` and ``partner_pattern`` are ours: the CRM only says a deal went
    through the reseller programme or that its lead source mentions a partner.
    """

    products: tuple[str, ...] = PRODUCTS
    won_stages: tuple[str, ...] = WON_STAGES
    pending_stages: tuple[str, ...] = PENDING_STAGES
    reseller_label: str = "Reseller"
    partner_label: str = "Partner"
    direct_label: str = "Direct"
    partner_fragment: str = "artner"
    new_business_type: str = "New Business"
    horizon_months: int = 2


@dataclass(frozen=True)
class FlashConfig:
    """Where the workbook data lives and which headers it needs."""

    data_sheets: tuple[str, ...] = ("2025 Data", "2026 Data")
    header_row: int = 1
    first_data_row: int = 2
    headers: dict[str, str] = field(default_factory=field_headers)


# Products whose amounts the live totals check adds up; the rest are left out of it.
GEO_SUMMARY_PRODUCTS: tuple[str, ...] = (
    "arbor", "bramble", "garnet", "harbor", "iris", "juniper", "nimbus", "onyx",
)
