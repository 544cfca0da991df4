"""Column expressions shared by the operators."""

from tallyguard.functions.money import money_zero, round_mean_to_cents, to_money
from tallyguard.functions.reasons import reasons_text

__all__ = ["money_zero", "round_mean_to_cents", "reasons_text", "to_money"]
