"""Fraud rules over each person's claims, and the scores built from them.

Every person rule depends on the claim only through its person, its loss date
and (for the other-contracts rule) its contract. So the rules are computed on
a compact table with one row per known person and loss date, and joined back
to the claims once, on (person, loss date).

Shape of the plan, chosen for skewed identities (a placeholder person may own
a third of all claims):

* the claims are reduced to (person, date) rows with partial aggregation, so a
  hot person is spread over many tasks until it has one row per date;
* that table is hash-partitioned by person once, and every window (whole
  person, person and month, person and day of year) reuses that partitioning;
  a person's partition holds one row per distinct date, not per claim;
* the lists of a person's contracts, which can be long for a placeholder, are
  built by person and month: each month starts from the contracts first claimed before it;
* yearly recurrences are found by a band join on (person, 61-day bucket of the
  earlier date): each claim date asks only for the few buckets that can hold a
  match, so no person's dates are paired all with all;
* the join back to the claims is a sort-merge join that AQE may split on a
  skewed (person, date) key, or a broadcast when the rule table is small;
* where lists are joined back, the claims of a placeholder's date are dealt out to
  several tasks (:func:`crowded_dates`): each of them gets lists of thousands of items,
  which AQE doesn't see in the size of the claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Thresholds, Weights
from claimscore.functions.columns import CLAIM_KEY, PERSON, is_yearly_recurrence, person_known
from claimscore.operators.claims import CLAIMS_CTE
from claimscore.operators.enrich import ENRICHED_CTE, HEADCOUNT_CTE, TIMELINED_PREFIX
from claimscore.operators.history import dated_triples, person_contract_firsts, person_dates
from claimscore.operators.lookup import BROADCAST_MAX_ROWS

_OTHER_ITEM = "struct<contract_id:string,claim_id:string,loss_date:date,guarantee_code:string>"
_EVIDENCE_ITEM = "struct<claim_id:string,loss_date:date,guarantee_code:string>"


def _day(col: str = "loss_date") -> Column:
    return F.unix_date(F.col(col))


# The per-person, per-date rule table ---------------------------------------------


def person_date_rules(
    claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds, *, calendar: bool = True
) -> DataFrame:
    """Per known person and loss date: the counts of that date and of the dates around it.

    Columns: the person, ``loss_date``, ``n_rows`` and ``n_triples`` (claims
    rows and distinct claim-guarantee pairs on that date), ``first_day`` (the
    person's earliest loss date as a day number) and, when asked for,
    the calendar counts (``same_day_count``, ``nearby_count``,
    ``anniversary_count``, ``near_anniversary_count``, ``month_count``).
    """
    rows = person_dates(claims)

    # One exchange: every window below is partitioned by the person plus
    # possibly more columns, which this hash partitioning already satisfies.
    rows = rows.repartition(*PERSON).withColumns(
        {
            "_d": _day(),
            "_y": F.year("loss_date"),
            "_m": F.month("loss_date"),
            "_dom": F.dayofmonth("loss_date"),
        }
    )
    n = thresholds.nearby_days
    by_person = Window.partitionBy(*PERSON)
    cols: dict[str, Column] = {"first_day": F.min("_d").over(by_person)}
    if calendar:
        by_date = by_person.orderBy("_d")
        same_md = Window.partitionBy(*PERSON, "_m", "_dom")
        same_m = Window.partitionBy(*PERSON, "_m").orderBy("_dom")
        same_ym = Window.partitionBy(*PERSON, "_y", "_m")
        cols["_near"] = F.sum("n_rows").over(by_date.rangeBetween(-n, n))
        cols["_md"] = F.sum("n_rows").over(same_md)
        cols["_m_near"] = F.sum("n_rows").over(same_m.rangeBetween(-n, n))
        cols["_ym"] = F.sum("n_rows").over(same_ym)
        cols["_ym_near"] = F.sum("n_rows").over(same_ym.orderBy("_dom").rangeBetween(-n, n))
    out = rows.withColumns(cols)
    if calendar:
        dated = F.col("loss_date").isNotNull()

        def when_dated(value: Column) -> Column:
            return F.when(dated, value).otherwise(F.lit(0)).cast("bigint")

        out = out.withColumns(
            {
                "same_day_count": when_dated(F.col("n_rows") - 1),
                "nearby_count": when_dated(F.col("_near") - F.col("n_rows")),
                "anniversary_count": when_dated(F.col("_md") - F.col("n_rows")),
                "near_anniversary_count": when_dated(
                    (F.col("_m_near") - F.col("_md")) - (F.col("_ym_near") - F.col("n_rows"))
                ),
                "month_count": when_dated(F.col("_ym")),
            }
        )
    keep = [*PERSON, "loss_date", "n_rows", "n_triples", "first_day"]
    if calendar:
        keep += ["same_day_count", "nearby_count", "anniversary_count", "near_anniversary_count", "month_count"]
    return out.select(*keep)


def person_contract_counts(claims: DataFrame) -> DataFrame:
    """Per known person, the number of distinct contracts; counted in two steps, both combined map-side."""
    known = claims.where(person_known())
    return known.groupBy(*PERSON).agg(F.count_distinct("contract_id").cast("int").alias("contract_count"))


def _month(day: str | Column) -> Column:
    """Months since year 0, to cut a person's dates into ranges."""
    return F.year(day) * 12 + F.month(day)


def person_contract_lists(claims: DataFrame) -> DataFrame:
    """Per known person and loss date, the contracts first claimed by then (``others_all``), where there are several.

    Each contract comes with its earliest dated claim. A person's dates are cut into
    months, and every month is a group of its own that starts from the contracts first
    claimed before it. So the lists of a placeholder identity are built by as many
    tasks as it has months with claims. A contract is sent only to months that have
    a claim of the person, which is less than the lists hold in the end.
    """
    dates = claims.where(person_known() & F.col("loss_date").isNotNull()).select(*PERSON, "loss_date").distinct()
    months = dates.groupBy(*PERSON).agg(F.collect_set(_month("loss_date")).alias("_months"))
    firsts = person_contract_firsts(claims).where("first IS NOT NULL AND contract_id IS NOT NULL")
    item = F.struct("contract_id", "first.claim_id", "first.loss_date", "first.guarantee_code").cast(_OTHER_ITEM)
    since = _month("first.loss_date")
    held = firsts.join(months, list(PERSON)).select(
        *PERSON,
        F.explode(F.filter("_months", lambda m: m >= since)).alias("_m"),
        F.col("first.loss_date").alias("loss_date"),
        item.alias("item"),
    )
    asked = dates.select(*PERSON, _month("loss_date").alias("_m"), "loss_date", F.lit(None).cast(_OTHER_ITEM).alias("item"))
    so_far = Window.partitionBy(*PERSON, "_m").orderBy(_day()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lists = held.unionByName(asked).repartition(*PERSON, "_m").withColumn("others_all", F.collect_list("item").over(so_far))
    # A single contract is the claim's own, so nothing is lost without it.
    return lists.where("item IS NULL AND size(others_all) > 1").select(*PERSON, "loss_date", "others_all")


def recurrence_probes(dates: DataFrame, tolerance: int, keys: tuple[str, ...] = PERSON) -> DataFrame:
    """For each person (``keys``) and claim date, the buckets of earlier dates that can match.

    Band k (k = 1, 2, ...) holds the earlier dates 365k + 2 - T to 365k + 2 + T
    days before; only bands that reach back to the person's first date are
    probed, and each band of 2T + 1 days touches at most two buckets of that
    width. Bands of neighbouring years can share a bucket, which is probed once.
    """
    width = 2 * tolerance + 1
    d = _day()
    bands = F.floor((d - F.col("first_day") - 2 + tolerance) / 365).cast("int")
    probes = (
        dates.where(F.col("loss_date").isNotNull())
        .select(*keys, "loss_date", d.alias("_d"), bands.alias("_bands"))
        .where(F.col("_bands") >= 1)
    )

    def buckets(k: Column) -> Column:
        middle = F.col("_d") - 365 * k - 2
        first, last = (F.floor((middle + side) / width).cast("int") for side in (-tolerance, tolerance))
        return F.sequence(first, last)

    touched = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.col("_bands")), buckets)))
    return probes.select(*keys, "loss_date", "_d", F.explode(touched).alias("_bucket"))


def bucketed(df: DataFrame, tolerance: int, date_col: str) -> DataFrame:
    """Earlier dates with the bucket in which :func:`recurrence_probes` looks for them."""
    width = 2 * tolerance + 1
    return df.withColumn("_bucket", F.floor(_day(date_col) / width).cast("int"))


def recurrence_counts(claims: DataFrame, dates: DataFrame, tolerance: int) -> DataFrame:
    """Per person and claim date: distinct earlier (claim, date, guarantee) about whole years before."""
    probes = recurrence_probes(dates, tolerance)
    # The earlier side needs no window column, so it is taken from the per-date
    # counts before the rule table's person partitioning: the band join
    # distributes it by (person, bucket) itself.
    earlier = bucketed(
        person_dates(claims)
        .where(F.col("loss_date").isNotNull())
        .select(*PERSON, F.col("loss_date").alias("earlier_date"), "n_triples"),
        tolerance,
        "earlier_date",
    )
    hits = probes.join(earlier, [*PERSON, "_bucket"], "inner").where(
        is_yearly_recurrence(F.col("_d") - _day("earlier_date"), tolerance)
    )
    return hits.groupBy(*PERSON, "loss_date").agg(F.sum("n_triples").cast("int").alias("recurrence_count"))


def recurrence_matches(claims: DataFrame, dates: DataFrame, tolerance: int) -> DataFrame:
    """Per person and claim date, each matching earlier (claim, date, guarantee) and the gap in days."""
    probes = recurrence_probes(dates, tolerance)
    earlier = bucketed(
        dated_triples(claims).select(
            *PERSON,
            F.col("claim_id").alias("earlier_claim_id"),
            F.col("loss_date").alias("earlier_loss_date"),
            F.col("guarantee_code").alias("earlier_guarantee_code"),
        ),
        tolerance,
        "earlier_loss_date",
    )
    gap = F.col("_d") - _day("earlier_loss_date")
    return (
        probes.join(earlier, [*PERSON, "_bucket"], "inner")
        .where(is_yearly_recurrence(gap, tolerance))
        .select(
            *PERSON,
            "loss_date",
            "earlier_claim_id",
            "earlier_loss_date",
            "earlier_guarantee_code",
            gap.cast("int").alias("gap_days"),
        )
    )


def recurrence_evidence_table(claims: DataFrame, dates: DataFrame, tolerance: int) -> DataFrame:
    """Per person and claim date: the matching earlier triples, newest first."""
    matches = recurrence_matches(claims, dates, tolerance)
    grouped = matches.groupBy(*PERSON, "loss_date").agg(
        F.sort_array(
            F.collect_list(F.struct("earlier_loss_date", "earlier_claim_id", "earlier_guarantee_code")),
            asc=False,
        ).alias("_ev")
    )
    return grouped.select(
        *PERSON,
        "loss_date",
        F.transform(
            "_ev",
            lambda x: F.struct(
                x["earlier_claim_id"].alias("claim_id"),
                x["earlier_loss_date"].alias("loss_date"),
                x["earlier_guarantee_code"].alias("guarantee_code"),
            ),
        ).alias("evidence"),
        F.size("_ev").cast("int").alias("recurrence_count"),
    )


def _join_by_date(table: DataFrame, other: DataFrame) -> DataFrame:
    """``table`` with the columns of ``other`` for the same person and loss date.

    Joined on the same null-safe keys as the join back to the claims, so the
    result is already distributed the way that join needs it.
    """
    keys = (*PERSON, "loss_date")
    values = [c for c in other.columns if c not in keys]
    o = other.select(*[F.col(c).alias(f"_q_{c}") for c in keys], *values)
    cond = [table[c] == o[f"_q_{c}"] for c in PERSON] + [table["loss_date"].eqNullSafe(o["_q_loss_date"])]
    return table.join(o, cond, "left").select(*table.columns, *values)


def person_rules(
    claims: DataFrame,
    thresholds: Thresholds = DEFAULT.thresholds,
    *,
    calendar: bool = True,
    contracts: bool = True,
    lists: bool = True,
    recurrence: str | None = "evidence",
) -> DataFrame:
    """The rule table keyed by (person, loss_date), with the requested rule families.

    ``contracts`` adds the number of the person's contracts and, unless ``lists``
    is off, the contracts claimed by each date. ``recurrence`` is
    ``'evidence'`` (matching claims and their count), ``'count'`` (count only,
    cheaper) or ``None``.
    """
    table = person_date_rules(claims, thresholds, calendar=calendar)
    rec = None
    if recurrence == "evidence":
        rec = recurrence_evidence_table(claims, table, thresholds.recurrence_tolerance)
    elif recurrence == "count":
        rec = recurrence_counts(claims, table, thresholds.recurrence_tolerance)
    if rec is not None and not (calendar or contracts):
        # Dates without a match get their defaults at the join back to the claims.
        return rec
    if contracts:
        table = table.join(person_contract_counts(claims), list(PERSON), "left")
    if contracts and lists:
        table = _join_by_date(table, person_contract_lists(claims))
    return table if rec is None else _join_by_date(table, rec)


# Items that the claims of one person and date may list together before they are
# dealt out to several tasks: some 25 MB of text.
LISTED_PER_PART = 500_000


def crowded_dates(claims: DataFrame, listed: int = LISTED_PER_PART) -> DataFrame | None:
    """Persons' loss dates whose claims may list more than ``listed`` items, and the ``_parts`` to deal them into.

    A claim lists no more other contracts than its person has claims, so only persons
    with over sqrt(``listed``) claims count. They are few, at most one for as many claims.
    None without such a date.
    """
    dated = claims.where(person_known() & F.col("loss_date").isNotNull())
    busy = dated.groupBy(*PERSON).agg(F.count(F.lit(1)).alias("_all")).where(F.col("_all") * F.col("_all") > listed)
    by_date = dated.join(F.broadcast(busy), list(PERSON)).groupBy(*PERSON, "loss_date", "_all").count()
    parts = F.ceil(F.col("count") * F.col("_all") / listed).cast("int")
    crowded = by_date.select(*PERSON, "loss_date", parts.alias("_parts")).where("_parts > 1")
    found = crowded.limit(BROADCAST_MAX_ROWS + 1).collect()
    if len(found) > BROADCAST_MAX_ROWS:
        return crowded
    return F.broadcast(claims.sparkSession.createDataFrame(found, crowded.schema)) if found else None


def join_person_rules(rows: DataFrame, table: DataFrame, crowded: DataFrame | None = None) -> DataFrame:
    """Attach the rule table to each row by person and loss date (NULL dates match NULL).

    The rows of ``crowded`` dates are dealt into parts by claim, and each part gets
    its own copy of the date's rules.
    """
    if crowded is not None:
        keys, columns = [*PERSON, "loss_date"], rows.columns
        parts = F.coalesce("_parts", F.lit(1))
        table = table.join(crowded, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
        dealt = rows.join(crowded, keys, "left").withColumn("_part", F.pmod(F.xxhash64("claim_id"), parts).cast("int"))
        joined = _join_person_rules(dealt.select(*columns, "_part"), table.drop("_parts"), ["_part"])
        return joined.drop("_part")
    return _join_person_rules(rows, table, [])


def _join_person_rules(rows: DataFrame, table: DataFrame, more_keys: list[str]) -> DataFrame:
    keys = [*PERSON, *more_keys]
    rule_cols = [c for c in table.columns if c not in (*keys, "loss_date")]
    t = table.select(
        *[F.col(c).alias(f"_p_{c}") for c in (*keys, "loss_date")],
        *[F.col(c).alias(f"_r_{c}") for c in rule_cols],
        F.lit(True).alias("_r_matched"),
    )
    cond = [rows[c] == t[f"_p_{c}"] for c in keys] + [rows["loss_date"].eqNullSafe(t["_p_loss_date"])]
    joined = rows.join(t, cond, "left")
    return joined.select(*[rows[c] for c in rows.columns], *[F.col(f"_r_{c}") for c in rule_cols], "_r_matched")


def _r(name: str) -> Column:
    return F.col(f"_r_{name}")


def rule_columns(thresholds: Thresholds = DEFAULT.thresholds) -> dict[str, Column]:
    """Per-row rule results from the attached rule table, for the columns present."""
    dated = F.col("loss_date").isNotNull()
    others = F.array_sort(F.filter(_r("others_all"), lambda x: x["contract_id"] != F.col("contract_id")))
    no_others = F.array().cast(f"array<{_OTHER_ITEM}>")
    return {
        "recurrence_count": F.coalesce(_r("recurrence_count"), F.lit(0)).cast("int"),
        "evidence": F.coalesce(_r("evidence"), F.array().cast(f"array<{_EVIDENCE_ITEM}>")),
        "contract_count": _r("contract_count"),
        "others": F.coalesce(F.when(dated, others), no_others),
        "same_day_count": F.coalesce(_r("same_day_count"), F.lit(0)).cast("bigint"),
        "nearby_count": F.coalesce(_r("nearby_count"), F.lit(0)).cast("bigint"),
        "anniversary_count": F.coalesce(_r("anniversary_count"), F.lit(0)).cast("bigint"),
        "near_anniversary_count": F.coalesce(_r("near_anniversary_count"), F.lit(0)).cast("bigint"),
        "month_count": F.coalesce(_r("month_count"), F.lit(0)).cast("bigint"),
    }


def with_rules(
    rows: DataFrame,
    table: DataFrame,
    names: list[str],
    thresholds: Thresholds = DEFAULT.thresholds,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Rows with the named per-row rule columns; ``crowded`` as for :func:`join_person_rules`."""
    joined = join_person_rules(rows, table, crowded)
    cols = rule_columns(thresholds)
    out = joined.withColumns({name: cols[name] for name in names})
    return out.select(*rows.columns, *names)


# Rule queries over the claims ---------------------------------------------------------


def annual_recurrence(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim with its count of earlier claims about a whole number of years before."""
    table = person_rules(claims, thresholds, calendar=False, contracts=False, recurrence="count")
    out = with_rules(claims.select(*CLAIM_KEY), table, ["recurrence_count"], thresholds)
    return out.withColumn("has_recurrence", F.col("recurrence_count") > 0)


def recurrence_evidence(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim with the earlier claims that make it a yearly recurrence, newest first."""
    table = person_rules(claims, thresholds, calendar=False, contracts=False, recurrence="evidence")
    return with_rules(claims.select(*CLAIM_KEY), table, ["evidence"], thresholds, crowded_dates(claims))


def recurrence_pairs(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim paired with every distinct earlier triple of its person about whole years before."""
    tol = thresholds.recurrence_tolerance
    table = person_date_rules(claims, thresholds, calendar=False)
    matches = recurrence_matches(claims, table, tol)
    known = claims.where(person_known() & F.col("loss_date").isNotNull()).select(
        "claim_id", "contract_id", "guarantee_code", "loss_date", *PERSON
    )
    return (
        known.join(matches, [*PERSON, "loss_date"], "inner")
        .select(
            "claim_id",
            "contract_id",
            "guarantee_code",
            "loss_date",
            "earlier_claim_id",
            "earlier_loss_date",
            "earlier_guarantee_code",
            "gap_days",
        )
        .distinct()
    )


def contract_multiplicity(claims: DataFrame) -> DataFrame:
    """Each claim with the number of distinct contracts of its person (NULL without a person).

    Counted per person and joined back on the person.
    """
    per_person = person_contract_counts(claims)
    return claims.select(*CLAIM_KEY).join(
        per_person.select(*[F.col(c).alias(f"_p_{c}") for c in PERSON], "contract_count"),
        [F.col(c) == F.col(f"_p_{c}") for c in PERSON],
        "left",
    ).select(*CLAIM_KEY, "contract_count")


def other_contract_evidence(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim with one example earlier or same-day claim per other contract of its person."""
    table = person_contract_lists(claims)
    return with_rules(claims.select(*CLAIM_KEY), table, ["others"], thresholds, crowded_dates(claims))


def _calendar_rule(claims: DataFrame, names: list[str], thresholds: Thresholds) -> DataFrame:
    table = person_rules(claims, thresholds, calendar=True, contracts=False, recurrence=None)
    return with_rules(claims.select(*CLAIM_KEY), table, names, thresholds)


def same_day_claims(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim with the number of its person's other claims on the same loss date."""
    return _calendar_rule(claims, ["same_day_count"], thresholds)


def nearby_claims(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim with its person's claims one to ``nearby_days`` days apart."""
    return _calendar_rule(claims, ["nearby_count"], thresholds)


def exact_anniversary(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim with its person's claims on the same day and month of another year."""
    return _calendar_rule(claims, ["anniversary_count"], thresholds)


def near_anniversary(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim with its person's claims in the same month of another year, 1 to 3 days off."""
    return _calendar_rule(claims, ["near_anniversary_count"], thresholds)


def monthly_burst(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim with its person's claims in the same calendar month, flagged above the limit."""
    out = _calendar_rule(claims, ["month_count"], thresholds)
    return out.withColumn("is_burst", F.col("month_count") > thresholds.burst_limit)


# Contract-date and group-size rules ------------------------------------------------------


def _proximity_points(date_col: str, days: int, weight: int, mode: str) -> Column:
    """Weight when the loss is close to a contract date; NULL dates give 0.

    ``'delay'``: the contract date is less than ``days`` after the loss, so
    every loss from ``days - 1`` days before the date onwards counts.
    ``'elapsed'``: the loss falls 0 to ``days - 1`` days after the date.
    """
    if mode == "delay":
        cond = F.datediff(date_col, "loss_date") < days
    elif mode == "elapsed":
        since = F.datediff("loss_date", date_col)
        cond = (since >= 0) & (since < days)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return F.when(cond, F.lit(weight)).otherwise(F.lit(0))


def inception_points(
    thresholds: Thresholds = DEFAULT.thresholds, weights: Weights = DEFAULT.weights, mode: str = "delay"
) -> Column:
    """Points for a loss close to the contract's effective date."""
    return _proximity_points("effective_date", thresholds.inception_days, weights.inception, mode)


def amendment_points(
    thresholds: Thresholds = DEFAULT.thresholds, weights: Weights = DEFAULT.weights, mode: str = "delay"
) -> Column:
    """Points for a loss close to the contract's last amendment."""
    return _proximity_points("amended_date", thresholds.amendment_days, weights.amendment, mode)


def small_group_points(thresholds: Thresholds = DEFAULT.thresholds, weights: Weights = DEFAULT.weights) -> Column:
    """Weight when the contract has fewer members than the threshold (NULL gives 0)."""
    return F.when(F.col("headcount") < thresholds.small_group_size, F.lit(weights.small_group)).otherwise(F.lit(0))


_FLAG_COLUMNS = ("claim_id", "contract_id", "guarantee_code", "loss_date", *PERSON, "payment_loss_date")


def inception_proximity(rows: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Timeline rows flagged when the loss is close to or after the effective date."""
    return rows.select(
        *_FLAG_COLUMNS,
        "effective_date",
        F.datediff("effective_date", "loss_date").alias("inception_delay"),
        inception_points(thresholds).alias("inception_points"),
    )


def amendment_proximity(rows: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Timeline rows flagged when the loss is close to or after the last amendment."""
    return rows.select(
        *_FLAG_COLUMNS,
        "amended_date",
        F.datediff("amended_date", "loss_date").alias("amendment_delay"),
        amendment_points(thresholds).alias("amendment_points"),
    )


def small_group(rows: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Rows with headcount flagged when the contract has fewer members than the threshold."""
    return rows.select(*_FLAG_COLUMNS, "headcount", small_group_points(thresholds).alias("small_group_points"))


# Scores ----------------------------------------------------------------------------------------


def score_column() -> Column:
    """Contract count plus yearly recurrences; NULL without a person."""
    return (F.col("contract_count") + F.col("recurrence_count")).cast("int")


def fraud_score(claims: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Each claim scored as its person's contract count plus its yearly recurrences."""
    table = person_rules(claims, thresholds, calendar=False, contracts=True, lists=False, recurrence="count")
    out = with_rules(claims.select(*CLAIM_KEY), table, ["recurrence_count", "contract_count"], thresholds)
    return out.withColumn("score", score_column())


def weighted_score_column(thresholds: Thresholds = DEFAULT.thresholds, weights: Weights = DEFAULT.weights) -> Column:
    """Sum of the weights of the rules that fire; never NULL."""

    def add(cond: Column, weight: int) -> Column:
        return F.when(cond, F.lit(weight)).otherwise(F.lit(0))

    return (
        add(F.col("same_day_count") > 0, weights.same_day)
        + add(F.col("nearby_count") > 0, weights.nearby)
        + add(F.col("anniversary_count") > 0, weights.exact_anniversary)
        + add(F.col("near_anniversary_count") > 0, weights.near_anniversary)
        + add(F.col("month_count") > thresholds.burst_limit, weights.monthly_burst)
        + add(F.col("contract_count") > 1, weights.multiple_contracts)
        + add(F.col("headcount") < thresholds.small_group_size, weights.small_group)
        + inception_points(thresholds, weights, mode="elapsed")
        + amendment_points(thresholds, weights, mode="elapsed")
    ).cast("int")


def weighted_score(
    rows: DataFrame,
    claims: DataFrame,
    thresholds: Thresholds = DEFAULT.thresholds,
    weights: Weights = DEFAULT.weights,
) -> DataFrame:
    """Rows with headcount scored by the weights of every rule that fires."""
    table = person_rules(claims, thresholds, calendar=True, contracts=True, lists=False, recurrence=None)
    names = ["same_day_count", "nearby_count", "anniversary_count", "near_anniversary_count", "month_count", "contract_count"]
    out = with_rules(rows, table, names, thresholds)
    return out.select(*_FLAG_COLUMNS, weighted_score_column(thresholds, weights).alias("weighted_score"))


# Reference SQL ---------------------------------------------------------------------------------
# Written as correlated self-joins over each person's claims, independently of
# the window and band-join plan above.

_KEYS_SQL = ", ".join(f"c.{k}" for k in CLAIM_KEY)
_SAME_PERSON_SQL = (
    "h.last_name = c.last_name AND h.first_name = c.first_name AND h.birth_date = c.birth_date"
)
_DATED_PERSON_SQL = (
    "c.last_name IS NOT NULL AND c.first_name IS NOT NULL AND c.birth_date IS NOT NULL AND c.loss_date IS NOT NULL"
)
_HIST_CTE = """hist AS (
  SELECT DISTINCT last_name, first_name, birth_date, claim_id, loss_date, guarantee_code FROM claims
  WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL AND loss_date IS NOT NULL
)"""
_MATCH_SQL = "(c.loss_date - h.loss_date) >= 366 AND ((c.loss_date - h.loss_date) - 2 + 30) % 365 <= 60"

_RECURRENCE_COUNT_SQL = (
    f"CAST((SELECT count(*) FROM hist h WHERE {_SAME_PERSON_SQL} AND {_MATCH_SQL}) AS INTEGER)"
)
_CONTRACT_COUNT_SQL = (
    "CASE WHEN c.last_name IS NOT NULL AND c.first_name IS NOT NULL AND c.birth_date IS NOT NULL THEN "
    f"CAST((SELECT count(DISTINCT h.contract_id) FROM claims h WHERE {_SAME_PERSON_SQL}) AS INTEGER) END"
)


def _calendar_sql(condition: str, minus_self: bool) -> str:
    count = f"(SELECT count(*) FROM claims h WHERE {_SAME_PERSON_SQL} AND h.loss_date IS NOT NULL AND {condition})"
    if minus_self:
        count += " - 1"
    return f"CAST(CASE WHEN {_DATED_PERSON_SQL} THEN {count} ELSE 0 END AS BIGINT)"


_SAME_DAY_SQL = _calendar_sql("h.loss_date = c.loss_date", True)
_NEARBY_SQL = _calendar_sql("abs(h.loss_date - c.loss_date) BETWEEN 1 AND 3", False)
_ANNIVERSARY_SQL = _calendar_sql(
    "month(h.loss_date) = month(c.loss_date) AND day(h.loss_date) = day(c.loss_date) "
    "AND year(h.loss_date) <> year(c.loss_date)",
    False,
)
_NEAR_ANNIVERSARY_SQL = _calendar_sql(
    "month(h.loss_date) = month(c.loss_date) AND year(h.loss_date) <> year(c.loss_date) "
    "AND abs(day(h.loss_date) - day(c.loss_date)) BETWEEN 1 AND 3",
    False,
)
_MONTH_COUNT_SQL = _calendar_sql(
    "year(h.loss_date) = year(c.loss_date) AND month(h.loss_date) = month(c.loss_date)", False
)

ANNUAL_RECURRENCE_SQL = f"""
WITH {CLAIMS_CTE}, {_HIST_CTE}
SELECT {_KEYS_SQL}, {_RECURRENCE_COUNT_SQL} AS recurrence_count,
  {_RECURRENCE_COUNT_SQL} > 0 AS has_recurrence
FROM claims c
"""

RECURRENCE_EVIDENCE_SQL = f"""
WITH {CLAIMS_CTE}, {_HIST_CTE}
SELECT {_KEYS_SQL},
  coalesce((SELECT list({{'claim_id': h.claim_id, 'loss_date': h.loss_date, 'guarantee_code': h.guarantee_code}}
              ORDER BY h.loss_date DESC, h.claim_id DESC, h.guarantee_code DESC NULLS LAST)
            FROM hist h WHERE {_SAME_PERSON_SQL} AND {_MATCH_SQL}), []) AS evidence
FROM claims c
"""

RECURRENCE_PAIRS_SQL = f"""
WITH {CLAIMS_CTE}, {_HIST_CTE}
SELECT DISTINCT c.claim_id, c.contract_id, c.guarantee_code, c.loss_date,
  h.claim_id AS earlier_claim_id, h.loss_date AS earlier_loss_date, h.guarantee_code AS earlier_guarantee_code,
  CAST(c.loss_date - h.loss_date AS INTEGER) AS gap_days
FROM claims c JOIN hist h ON {_SAME_PERSON_SQL} AND {_MATCH_SQL}
"""

CONTRACT_MULTIPLICITY_SQL = f"""
WITH {CLAIMS_CTE}
SELECT {_KEYS_SQL}, {_CONTRACT_COUNT_SQL} AS contract_count FROM claims c
"""

OTHER_CONTRACT_EVIDENCE_SQL = f"""
WITH {CLAIMS_CTE}, cand AS (
  SELECT DISTINCT last_name, first_name, birth_date, claim_id, loss_date, guarantee_code, contract_id FROM claims
  WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL AND loss_date IS NOT NULL
), keyed AS (
  SELECT row_number() OVER () AS rid, * FROM claims
), ranked AS (
  SELECT c.rid, h.contract_id, h.claim_id, h.loss_date, h.guarantee_code,
    row_number() OVER (PARTITION BY c.rid, h.contract_id
                       ORDER BY h.loss_date, h.claim_id, h.guarantee_code NULLS FIRST) AS rn
  FROM keyed c JOIN cand h ON {_SAME_PERSON_SQL} AND h.loss_date <= c.loss_date AND h.contract_id <> c.contract_id
), lists AS (
  SELECT rid, list({{'contract_id': contract_id, 'claim_id': claim_id, 'loss_date': loss_date,
                     'guarantee_code': guarantee_code}} ORDER BY contract_id) AS others
  FROM ranked WHERE rn = 1 GROUP BY rid
)
SELECT {_KEYS_SQL}, coalesce(l.others, []) AS others FROM keyed c LEFT JOIN lists l ON c.rid = l.rid
"""

FRAUD_SCORE_SQL = f"""
WITH {CLAIMS_CTE}, {_HIST_CTE}, scored AS (
  SELECT {_KEYS_SQL}, {_RECURRENCE_COUNT_SQL} AS recurrence_count, {_CONTRACT_COUNT_SQL} AS contract_count
  FROM claims c
)
SELECT *, CAST(contract_count + recurrence_count AS INTEGER) AS score FROM scored
"""

SAME_DAY_CLAIMS_SQL = f"WITH {CLAIMS_CTE} SELECT {_KEYS_SQL}, {_SAME_DAY_SQL} AS same_day_count FROM claims c"
NEARBY_CLAIMS_SQL = f"WITH {CLAIMS_CTE} SELECT {_KEYS_SQL}, {_NEARBY_SQL} AS nearby_count FROM claims c"
EXACT_ANNIVERSARY_SQL = f"WITH {CLAIMS_CTE} SELECT {_KEYS_SQL}, {_ANNIVERSARY_SQL} AS anniversary_count FROM claims c"
NEAR_ANNIVERSARY_SQL = (
    f"WITH {CLAIMS_CTE} SELECT {_KEYS_SQL}, {_NEAR_ANNIVERSARY_SQL} AS near_anniversary_count FROM claims c"
)
MONTHLY_BURST_SQL = f"""
WITH {CLAIMS_CTE}
SELECT {_KEYS_SQL}, {_MONTH_COUNT_SQL} AS month_count, {_MONTH_COUNT_SQL} > 3 AS is_burst FROM claims c
"""


def _timelined_sql() -> str:
    return TIMELINED_PREFIX


def _enriched_sql() -> str:
    return f"{TIMELINED_PREFIX}, {HEADCOUNT_CTE}, {ENRICHED_CTE}"


_FLAG_SQL = "c.claim_id, c.contract_id, c.guarantee_code, c.loss_date, c.last_name, c.first_name, c.birth_date, c.payment_loss_date"

INCEPTION_PROXIMITY_SQL = f"""
WITH {_timelined_sql()}
SELECT {_FLAG_SQL}, c.effective_date, CAST(c.effective_date - c.loss_date AS INTEGER) AS inception_delay,
  CASE WHEN c.effective_date - c.loss_date < 30 THEN 1 ELSE 0 END AS inception_points
FROM timelined c
"""

AMENDMENT_PROXIMITY_SQL = f"""
WITH {_timelined_sql()}
SELECT {_FLAG_SQL}, c.amended_date, CAST(c.amended_date - c.loss_date AS INTEGER) AS amendment_delay,
  CASE WHEN c.amended_date - c.loss_date < 30 THEN 1 ELSE 0 END AS amendment_points
FROM timelined c
"""

SMALL_GROUP_SQL = f"""
WITH {_enriched_sql()}
SELECT {_FLAG_SQL}, c.headcount, CASE WHEN c.headcount < 3 THEN 1 ELSE 0 END AS small_group_points
FROM enriched c
"""

WEIGHTED_SCORE_SQL = f"""
WITH {_enriched_sql()}, counted AS (
  SELECT c.*, {_SAME_DAY_SQL} AS same_day_count, {_NEARBY_SQL} AS nearby_count,
    {_ANNIVERSARY_SQL} AS anniversary_count, {_NEAR_ANNIVERSARY_SQL} AS near_anniversary_count,
    {_MONTH_COUNT_SQL} AS month_count, {_CONTRACT_COUNT_SQL} AS contract_count
  FROM enriched c
)
SELECT {_FLAG_SQL}, CAST(
    (CASE WHEN same_day_count > 0 THEN 4 ELSE 0 END)
  + (CASE WHEN nearby_count > 0 THEN 3 ELSE 0 END)
  + (CASE WHEN anniversary_count > 0 THEN 2 ELSE 0 END)
  + (CASE WHEN near_anniversary_count > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN month_count > 3 THEN 2 ELSE 0 END)
  + (CASE WHEN contract_count > 1 THEN 2 ELSE 0 END)
  + (CASE WHEN headcount < 3 THEN 1 ELSE 0 END)
  + (CASE WHEN loss_date - effective_date >= 0 AND loss_date - effective_date < 30 THEN 1 ELSE 0 END)
  + (CASE WHEN loss_date - amended_date >= 0 AND loss_date - amended_date < 30 THEN 1 ELSE 0 END)
  AS INTEGER) AS weighted_score
FROM counted c
"""

RULE_FIRING_SUMMARY_SQL = f"""
WITH {_enriched_sql()}, {_HIST_CTE}, scored AS (
  SELECT c.*, {_RECURRENCE_COUNT_SQL} AS recurrence_count, {_CONTRACT_COUNT_SQL} AS contract_count FROM enriched c
)
SELECT count(*) AS rows,
  count(*) FILTER (WHERE recurrence_count > 0) AS recurrence_rows,
  count(*) FILTER (WHERE contract_count > 1) AS multi_contract_rows,
  count(*) FILTER (WHERE effective_date - loss_date < 30) AS inception_rows,
  count(*) FILTER (WHERE amended_date - loss_date < 30) AS amendment_rows,
  count(*) FILTER (WHERE headcount < 3) AS small_group_rows,
  count(*) FILTER (WHERE contract_count IS NULL) AS null_score_rows
FROM scored
"""

SCORED_CLAIMS_WITHOUT_TEXT_SQL = f"""
WITH {_enriched_sql()}, {_HIST_CTE}, scored AS (
  SELECT c.*, {_RECURRENCE_COUNT_SQL} AS recurrence_count, {_CONTRACT_COUNT_SQL} AS contract_count FROM enriched c
)
SELECT claim_id, contract_id, guarantee_code, handling_type, loss_date, last_name, first_name, birth_date,
  risk_code, first_period_start, first_period_end, gross_total, paid_days, net_total, risk_nature, event_kind,
  guarantee_label, management_mode, effective_date, amended_date, payment_loss_date,
  CAST(effective_date - loss_date AS INTEGER) AS inception_delay,
  CAST(amended_date - loss_date AS INTEGER) AS amendment_delay,
  headcount, recurrence_count, recurrence_count > 0 AS has_recurrence, contract_count,
  CASE WHEN effective_date - loss_date < 30 THEN 1 ELSE 0 END AS inception_points,
  CASE WHEN amended_date - loss_date < 30 THEN 1 ELSE 0 END AS amendment_points,
  CASE WHEN headcount < 3 THEN 1 ELSE 0 END AS small_group_points,
  CAST(contract_count + recurrence_count AS INTEGER) AS score
FROM scored
"""
