"""Rule-based monitoring of bank transactions on Spark.

Raw statement exports are parsed into a typed ledger, trailing-window rules are
scored per account in one pass over daily aggregates, and the result is one
alert per account, value date and rule. Every step is a DataFrame
transformation built from Spark's own expressions, so Catalyst plans it and the
same code runs on one machine or a cluster.
"""

from ledgerwatch.operators.rules import DEFAULT_RULES, RuleSpec

__all__ = ["DEFAULT_RULES", "RuleSpec"]
