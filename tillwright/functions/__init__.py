"""Column expressions shared by the cleaning, modelling and reporting steps."""

from tillwright.functions.casts import strict_date, strict_number, strict_rounded_int, strict_time
from tillwright.functions.dates import age_band, date_key
from tillwright.functions.numeric import div_round, exact_mean, money, pct, round_half_away
from tillwright.functions.rules import DEFAULT_RULES, Rules
from tillwright.functions.text import clean_label, map_gender, normalize_payment, word_case

__all__ = [
    "DEFAULT_RULES",
    "Rules",
    "age_band",
    "clean_label",
    "date_key",
    "div_round",
    "exact_mean",
    "map_gender",
    "money",
    "normalize_payment",
    "pct",
    "round_half_away",
    "strict_date",
    "strict_number",
    "strict_rounded_int",
    "strict_time",
    "word_case",
]
