"""Conform the raw sources into typed, scoped fact tables.

Every later operator reads only these canonical tables.  Filters on typed source columns
(period, product, load type, work order) are written against the raw columns so that they
reach the Parquet scan as pushed predicates; text cleaning happens after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.dates import (
    month_of, parse_day, period_of, service_month, window_start_month, window_start_period,
)
from callfunnel.functions.numbers import truncate, truncated_count, zero_if_missing
from callfunnel.functions.text import (
    canonical_campaign, classify_product, in_values, normalize_key, normalize_label,
    strip_space,
)

def activity_clean(activity: DataFrame, product_work_orders: DataFrame,
                   product_groups: DataFrame, as_of=None, *,
                   work_orders=params.ACTIVITY_WORK_ORDERS,
                   excluded_products=params.ACTIVITY_EXCLUDED_PRODUCTS,
                   campaigns=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, scoped and classified dialler activity: the shared fact of all activity datasets.

    Each activity row (repeats kept) appears once per work-order row of its product among the
    reported work orders, and once per product-dimension row of its product (once if none), in
    the trailing thirteen months.  Only products of a campaign are kept.  Measures typed as text
    are truncated toward zero, anything unreadable counting 0; an unreadable day becomes null
    but the row stays.  ``carry`` names source columns to take along.
    """
    orders = (product_work_orders.filter(in_values("work_order", work_orders))
              .select("product_id", "work_order"))
    groups = product_groups.select("product_id")
    joined = (_campaign_activity(activity, as_of, excluded_products, campaigns)
              .join(orders, "product_id", "inner").join(groups, "product_id", "left"))
    return _typed_activity(joined, campaigns, carry)


def _campaign_activity(activity: DataFrame, as_of, excluded_products, campaigns) -> DataFrame:
    """Raw activity of campaign products in the trailing thirteen months."""
    campaigns = params.CAMPAIGN_PRODUCTS if campaigns is None else campaigns
    in_campaign = tuple(p for pids in campaigns.values() for p in pids)
    return activity.filter(
        (F.col("period") >= window_start_period(as_of))
        & in_values("product_id", in_campaign)
        & ~in_values("product_id", excluded_products))


def _typed_activity(rows: DataFrame, campaigns, carry: tuple[str, ...]) -> DataFrame:
    return rows.select(
        F.col("work_order").cast("bigint").alias("work_order"),
        F.col("period").cast("int").alias("period"),
        parse_day(F.col("day")).alias("day"),
        normalize_key(F.col("agent_code")).alias("agent"),
        F.col("product_id").cast("int").alias("product_id"),
        classify_product("product_id", campaigns).alias("campaign"),
        truncated_count(F.col("attempts")).alias("attempts"),
        truncated_count(F.col("contacts")).alias("contacts"),
        truncated_count(F.col("commitments")).alias("commitments"),
        truncated_count(F.col("amount")).alias("amount"),
        F.coalesce(F.col("shift"), F.lit(0.0)).alias("shift"),
        F.coalesce(F.col("talk"), F.lit(0.0)).alias("talk"),
        F.coalesce(F.col("available"), F.lit(0.0)).alias("available"),
        F.coalesce(F.col("aht"), F.lit(0.0)).alias("aht"),
        *carry,
    )


def activity_in_force(activity: DataFrame, product_work_orders: DataFrame, as_of=None, *,
                      work_orders=params.ACTIVITY_WORK_ORDERS,
                      excluded_products=params.ACTIVITY_EXCLUDED_PRODUCTS,
                      campaigns=None) -> DataFrame:
    """Clean activity, each row once, with the work order that its product had on that day.

    An order counts from its ``valid_from`` day until the product's next one; without a date it
    counts from the beginning, and of several from the same day the smallest does.  Undated rows take
    the first day of their period.  Rows without an order in force, or with one that isn't among
    ``work_orders``, are left out.
    """
    next_order = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    history = (product_work_orders.filter(F.col("work_order").isNotNull())
               .groupBy("product_id", "valid_from").agg(F.min("work_order").alias("work_order"))
               .withColumn("valid_until", F.lead("valid_from").over(next_order))
               .filter(in_values("work_order", work_orders)))
    worked_on = F.coalesce(parse_day(F.col("day")),
                           F.to_date((F.col("period") * 100 + 1).cast("string"), "yyyyMMdd"))
    in_force = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("worked_on")))
                & (F.col("valid_until").isNull() | (F.col("worked_on") < F.col("valid_until"))))
    rows = (_campaign_activity(activity, as_of, excluded_products, campaigns)
            .withColumn("worked_on", worked_on)
            .join(history, "product_id").filter(in_force))
    return _typed_activity(rows, campaigns, ())


def activity_daily(clean: DataFrame, *apart: str) -> DataFrame:
    """Clean activity summed per period, day, agent, campaign and work order: the compact fact
    every activity dataset can be derived from exactly.

    Counts are summed as longs and times as decimals; ``rows`` keeps the number of clean rows,
    so row-weighted means (handle time) stay exact.  Undated rows keep a null day.  Rows that
    differ in the columns ``apart`` are summed apart.
    """
    dec = "decimal(28,6)"
    return (clean.groupBy("period", "day", "agent", "campaign", "work_order", *apart)
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("attempts", "contacts", "commitments", "amount")],
                 *[F.sum(F.col(c).cast(dec)).alias(c) for c in ("shift", "talk", "available", "aht")],
                 F.count(F.lit(1)).alias("rows")))


def commissions_clean(commissions: DataFrame, as_of=None, *,
                      campaigns=params.SALES_CAMPAIGNS,
                      renames=None) -> DataFrame:
    """Commission sales of in-scope campaigns in the window, with normalised agent and campaign.

    Campaign text is compared after trimming, collapsing inner spaces and upper-casing, so
    ``' tc  titular'`` and ``'TC TITULAR'`` are the same campaign.  Repeats are kept.
    """
    renames = params.SALES_RENAMES if renames is None else renames
    label = normalize_label(F.col("campaign"))
    pairs = [F.lit(x) for kv in renames.items() for x in kv]
    renamed = F.coalesce(F.try_element_at(F.create_map(*pairs), label), label)
    return (commissions
            .filter(F.col("period") >= window_start_period(as_of))
            .filter(label.isin(*campaigns))
            .select(
                normalize_key(F.col("agent_code")).alias("agent"),
                F.col("period").cast("int").alias("period"),
                renamed.alias("campaign"),
                F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
                truncate(F.col("amount")).alias("amount")))


def unpaid_campaign_labels(commissions: DataFrame, as_of=None, *,
                           campaigns=params.SALES_CAMPAIGNS,
                           names=params.KNOWN_CAMPAIGN_NAMES) -> DataFrame:
    """What ``commissions_clean`` leaves out of the window because of its campaign text.

    Sales are summed for each normalised text first, so only distinct ones are compared with the known
    ``names``: ``nearest`` takes the fewest characters to insert, delete or replace.  Blank texts
    have none.
    """
    label = F.coalesce(normalize_label(F.col("campaign")), F.lit(""))
    known = F.array(*[F.lit(name) for name in names])
    nearest = F.array_min(F.transform(known, lambda name: F.struct(
        F.levenshtein("label", name).alias("distance"), name.alias("name"))))
    found = (commissions.filter(F.col("period") >= window_start_period(as_of))
             .groupBy(label.alias("label"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                  F.sum(truncate(F.col("amount"))).alias("amount"))
             .filter(~F.col("label").isin(*campaigns))
             .withColumn("found", F.when(F.col("label") != "", nearest)))
    return found.select("label", "rows", "units", "amount", F.col("found.name").alias("nearest"),
                        F.col("found.distance").alias("distance"),
                        canonical_campaign(F.col("found.name")).alias("campaign"))


def campaign_canonical(commissions: DataFrame, aliases=None) -> DataFrame:
    """Every distinct raw campaign text of the commission sales with its canonical name and the
    number of rows carrying it."""
    return (commissions
            .filter(F.col("campaign").isNotNull())
            .groupBy(F.col("campaign").alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw", canonical_campaign(F.col("raw"), aliases).alias("canonical"), "rows"))


def _normalize_header(name: str) -> str:
    """Header with underscores and non-breaking spaces as spaces, trimmed and upper-cased."""
    return name.replace("_", " ").replace("\u00a0", " ").strip().upper()


def _plain_header(name: str) -> str:
    """Header without accents, with underscores as spaces, trimmed and upper-cased."""
    import unicodedata

    text = unicodedata.normalize("NFKD", _normalize_header(name))
    return "".join(ch for ch in text if not unicodedata.combining(ch))


def find_column(columns: list[str], *patterns: str) -> str | None:
    """The first column whose header contains a pattern, ignoring case, accents and
    underscores; earlier patterns win, then earlier columns.  A header equal to the pattern
    wins over one that only contains it, so a short pattern such as ``OT`` does not bind to a
    longer header that happens to contain it when the exact header exists."""
    headers = [(c, _plain_header(c)) for c in columns]
    for pattern in patterns:
        wanted = _plain_header(pattern)
        exact = next((c for c, h in headers if h == wanted), None)
        if exact is not None:
            return exact
        for column, header in headers:
            if wanted in header:
                return column
    return None


def bind_ledger_columns(columns: list[str], rules=params.LEDGER_TOKEN_RULES) -> dict[str, str | None]:
    """Bind each ledger measure role to a column name by header tokens.

    A role takes the first column whose normalised header contains all its tokens and none of
    its excluded tokens; failing that, the first column containing all its alternate tokens.
    Matching is by substring, so a renamed bank file still binds, and the binding is reported
    so that a wrong match can be spotted.
    """
    headers = [(c, _normalize_header(c)) for c in columns]
    binding: dict[str, str | None] = {}
    for role, tokens, excluded, alternate in rules:
        found = next((c for c, h in headers
                      if all(t in h for t in tokens) and not any(x in h for x in excluded)), None)
        if found is None and alternate:
            found = next((c for c, h in headers if all(t in h for t in alternate)), None)
        binding[role] = found
    return binding


def ledger_column_binding(ledger: DataFrame) -> DataFrame:
    """One row per ledger role with the column it binds to (null when none matches)."""
    spark = ledger.sparkSession
    binding = bind_ledger_columns(ledger.columns)
    rows = [(role, col) for role, col in binding.items()]
    return spark.createDataFrame(rows, "role string, column_name string")


def ledger_conform(ledger: DataFrame, binding: dict[str, str | None] | None = None,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Dated ledger rows with measures bound to fixed roles, over all history.

    Copies and corrections sent by the bank all stay.  A role without a column reads 0, and a
    null or NaN measure is 0.  ``binding`` overrides the header token rules;
    ``carry`` names source columns to take along.
    """
    binding = bind_ledger_columns(ledger.columns) if binding is None else binding
    measures = []
    for role in params.LEDGER_ROLES:
        src = binding.get(role)
        value = zero_if_missing(F.col(f"`{src}`").cast("double")) if src else F.lit(0.0)
        measures.append(value.alias(role))
    day = F.to_date(F.col("day"))
    return (ledger.filter(F.col("day").isNotNull())
            .select(day.alias("day"), month_of(day).alias("month"),
                    F.col("office_code"), *measures, *carry))


def billing_conform(billing: DataFrame, as_of=None, *,
                    work_orders=None, client_token=params.CLIENT_TOKEN) -> DataFrame:
    """The bank's billing lines of known work orders with a parsed service month in the window.

    The service month is the leading number of the month text with the service year, written
    ``yyyy-MM`` (month 13 is kept as ``yyyy-13``); months are compared as text.
    """
    work_orders = tuple(wo for _, wo in params.WORK_ORDERS) if work_orders is None else work_orders
    month = service_month(F.col("service_month"), F.col("service_year"))
    return (billing
            .filter(in_values("work_order", work_orders))
            .filter(F.upper(F.col("client_name")).contains(client_token))
            .withColumn("month", month)
            .filter(F.col("month").isNotNull() & (F.col("month") >= window_start_month(as_of)))
            .select(
                F.col("line_id"), F.col("work_order"), F.col("month"),
                strip_space(F.col("portfolio")).alias("portfolio"),
                F.coalesce(F.col("provisioned"), F.lit(0.0)).alias("provisioned"),
                F.coalesce(F.col("invoiced"), F.lit(0.0)).alias("invoiced")))


def quality_clean(quality: DataFrame, as_of=None, campaigns=None) -> DataFrame:
    """Evaluated calls of campaign products in the window, classified, with the period taken
    from the call time (which may differ from the review's own month)."""
    campaigns = params.CAMPAIGN_PRODUCTS if campaigns is None else campaigns
    in_campaign = tuple(p for pids in campaigns.values() for p in pids)
    return (quality
            .filter((F.col("month") >= window_start_period(as_of))
                    & F.col("handled_at").isNotNull()
                    & in_values("product_id", in_campaign))
            .select(
                F.col("review_id"),
                F.col("agent_user").alias("agent"),
                period_of(F.col("handled_at")).alias("period"),
                F.col("cycle"),
                classify_product("product_id", campaigns).alias("campaign"),
                F.col("score")))


def loads_extract(loads: DataFrame, product_groups: DataFrame, as_of=None, *,
                  load_types=params.LOAD_TYPES, excluded_products=params.LOAD_EXCLUDED_PRODUCTS,
                  client_token=params.CLIENT_TOKEN, carry: tuple[str, ...] = ()) -> DataFrame:
    """The bank's campaign lead loads in the window, one row per load and matching product row.

    ``carry`` names source columns to take along.
    """
    client_products = (product_groups
                       .filter(F.upper(F.col("product_name")).contains(client_token))
                       .select("product_id"))
    return (loads
            .filter(in_values("load_type", load_types)
                    & (F.col("period") >= window_start_period(as_of))
                    & ~in_values("product_id", excluded_products))
            .join(client_products, "product_id", "inner")
            .select("load_id", "period", "product_id", "load_type",
                    F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"), *carry))
