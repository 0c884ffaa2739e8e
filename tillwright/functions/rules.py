"""Business rules of the cleaning job, kept in one frozen object.

Every constant the cleaning, repair and audit steps depend on lives here, so a
team can change a tolerance or a spelling list in one place and pass a modified
copy (``dataclasses.replace(DEFAULT_RULES, ...)``) to the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    # Discount tiers, in percent, that a transaction may legitimately carry.
    discount_tiers: tuple[int, ...] = (0, 5, 10, 15, 20, 25, 30)
    # Largest gap, in currency units, between sales - cost and profit that
    # still counts as "profit confirms sales".
    pnl_tolerance: str = "0.05"
    # Recomputed sales differ from recorded sales only when the gap exceeds
    # greatest(abs_tolerance, rel_tolerance * |recomputed|).
    sales_abs_tolerance: str = "0.10"
    sales_rel_tolerance: str = "0.002"
    # Plausible customer ages, inclusive.
    age_min: int = 18
    age_max: int = 100
    # Upper edges (exclusive) of the customer age bands and their labels; ages
    # at or above the last edge fall into the open band.
    age_band_edges: tuple[int, ...] = (25, 35, 45, 55, 65)
    age_band_labels: tuple[str, ...] = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+")
    # Gender spellings (after trim + upper) and the label each maps to.
    gender_map: tuple[tuple[str, str], ...] = (
        ("MALE", "Male"),
        ("FEMALE", "Female"),
        ("NON BINARY", "Non-Binary"),
        ("NON-BINARY", "Non-Binary"),
    )
    # Payment spellings (after trim + upper) and the method each maps to; the
    # debit card is matched with inner spaces removed.
    payment_map: tuple[tuple[str, str], ...] = (
        ("APPLE PAY", "Apple Pay"),
        ("BANK TRANSFER", "Bank Transfer"),
        ("CASH", "Cash"),
        ("CREDIT CARD", "Credit Card"),
        ("PAYPAL", "PayPal"),
    )
    payment_spaceless_map: tuple[tuple[str, str], ...] = (("DEBITCARD", "Debit Card"),)
    unknown_payment: str = "Unknown"
    unknown_customer_name: str = "Unknown Customer"
    unknown_gender: str = "Unknown"
    # Shipping method that never takes delivery time.
    pickup_method: str = "Pickup"
    # Raw spellings counted by the audit log as region and payment variants.
    region_variants: tuple[str, ...] = ("N. Varos", "West March", "ILE-SOREL", "inner fenn")
    payment_variants: tuple[str, ...] = ("credit card", "paypal", "DebitCard", "Bank transfer")
    # Status and return-flag values after word-casing.
    cancelled_status: str = "Cancelled"
    returned_status: str = "Returned"
    return_yes: str = "Yes"
    # Text columns trimmed and word-cased during staging.
    word_cased_columns: tuple[str, ...] = field(
        default=(
            "customer_segment",
            "sales_channel",
            "city",
            "order_status",
            "shipping_method",
            "return_flag",
            "return_reason",
        )
    )


DEFAULT_RULES = Rules()
