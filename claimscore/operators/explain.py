"""Readable text for each scored claim.

The text is built with built-in string and higher-order array functions, so
it is rendered on the executors inside the same stage as the score. Every part
is NULL-safe: a missing value prints as a placeholder and never blanks the
whole explanation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscore.functions.columns import day_text, text_or


def claim_summary_column() -> Column:
    """One sentence naming the claim, contract, loss date, guarantee label and insured names."""
    return F.format_string(
        "Claim %s on contract %s: loss of %s, guarantee \"%s\", insured %s, %s.",
        text_or(F.col("claim_id")),
        text_or(F.col("contract_id")),
        text_or(day_text(F.col("loss_date"))),
        text_or(F.col("guarantee_label")),
        text_or(F.col("last_name")),
        text_or(F.col("first_name")),
    )


def _listed(items: Column, *fields: str) -> Column:
    """The items as ``first (second, third, ...)``, separated by semicolons."""

    def written(item: Column) -> Column:
        first, *rest = (text_or(day_text(item[f]) if f == "loss_date" else item[f]) for f in fields)
        return F.concat(first, F.lit(" ("), F.concat_ws(", ", *rest), F.lit(")"))

    return F.array_join(F.transform(items, written), "; ")


def other_contracts_text(others: Column) -> Column:
    """A sentence with the person's other contracts and a claim on each; NULL if there are none."""
    listed = _listed(others, "contract_id", "claim_id", "guarantee_code", "loss_date")
    return F.when(F.size(others) > 0, F.format_string("Also insured under %d more: %s.", F.size(others), listed))


def recurrence_text(evidence: Column, count: Column) -> Column:
    """A sentence with the points for yearly recurrence and the earlier claims; NULL if there are none."""
    listed = _listed(evidence, "claim_id", "guarantee_code", "loss_date")
    return F.when(F.size(evidence) > 0, F.format_string("Yearly recurrence adds %d: after %s.", count, listed))


def explanation_column() -> Column:
    """The summary, then other contracts, then yearly recurrences, each on a line of its own."""
    return F.concat_ws(
        "\n",
        claim_summary_column(),
        other_contracts_text(F.col("others")),
        recurrence_text(F.col("evidence"), F.col("recurrence_count")),
    )
