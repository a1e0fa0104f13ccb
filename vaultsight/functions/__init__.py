"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python workers.
"""

from vaultsight.functions.dealing import deal_out
from vaultsight.functions.expressions import (
    CREDIT_TYPES,
    DEBIT_TYPES,
    KNOWN_TYPES,
    OPEN_END,
    OPEN_YEAR_START,
    WHITE_SPACE_CHARS,
    WHITE_SPACE_CLASS,
    credit_rule_amount,
    debit_rule_amount,
    floor_at_zero,
    month_end,
    month_label,
    normalized_type,
    round_ratio,
    strip_white_space,
)

__all__ = [
    "CREDIT_TYPES",
    "DEBIT_TYPES",
    "KNOWN_TYPES",
    "OPEN_END",
    "OPEN_YEAR_START",
    "WHITE_SPACE_CHARS",
    "WHITE_SPACE_CLASS",
    "credit_rule_amount",
    "deal_out",
    "debit_rule_amount",
    "floor_at_zero",
    "month_end",
    "month_label",
    "normalized_type",
    "round_ratio",
    "strip_white_space",
]
