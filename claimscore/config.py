"""Scope, thresholds and weights of the claims job.

Every value that decides which rows are in scope or how a rule fires lives
here, as frozen dataclasses, so that a job run can be reproduced from its
configuration alone. Operators turn these values into literals, which keeps
them inside Spark's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Scope:
    """Which settlement lines, claim files and payments the job considers."""

    # Settlement partition left out of the claims (the month being re-settled).
    excluded_partition: int = 202012
    # Snapshot of the claim files, contracts and companies.
    snapshot: int = 202104
    # Application and carrier codes of the group-protection book.
    app_code: int = 13
    carrier_code: int = 14
    # Only closed claims handled internally count.
    closed_status: str = "CLOS"
    excluded_handling: str = "DEL"
    # Client contracts kept out of fraud scoring.
    denied_contracts: tuple[str, ...] = ("10000003", "10000005")


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds, in days or members."""

    inception_days: int = 30
    amendment_days: int = 30
    small_group_size: int = 3
    burst_limit: int = 3
    recurrence_tolerance: int = 30
    nearby_days: int = 3


@dataclass(frozen=True)
class Weights:
    """Points a rule adds when it fires.

    The base score counts contracts and recurrences only; the weighted score
    adds each of these once when its rule fires.
    """

    same_day: int = 4
    nearby: int = 3
    exact_anniversary: int = 2
    near_anniversary: int = 1
    monthly_burst: int = 2
    multiple_contracts: int = 2
    small_group: int = 1
    inception: int = 1
    amendment: int = 1


@dataclass(frozen=True)
class JobConfig:
    scope: Scope = field(default_factory=Scope)
    thresholds: Thresholds = field(default_factory=Thresholds)
    weights: Weights = field(default_factory=Weights)


DEFAULT = JobConfig()

# Guarantee codes of the two event kinds; any other code is 'other'.
WORK_ACCIDENT_CODES = ("ITTA", "ITT_AT", "ITTA_HPR", "ITTA_PRO")
SICK_LEAVE_CODES = ("ITTM", "ITTM_HPR", "ITTM_PRO")
