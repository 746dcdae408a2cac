"""Data-quality checks.

A check is a query whose rows are the violations; it passes when there are
none. The functions named after check kinds return those violating rows.
:func:`run_checks` evaluates a whole suite and returns one result row per
check. Checks on the same model share its scans.
"""

from __future__ import annotations

import hashlib
import threading
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import count_where
from shoplake.plans.models_sql import (
    FCT_AD_PERFORMANCE_SQL,
    STG_AD_SPEND_SQL,
    STG_CUSTOMERS_SQL,
    STG_MARKETPLACE_ORDERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
)

# Accepted values of the checked status and label columns.
ORDER_STATUSES = ["created", "approved", "invoiced", "processing", "shipped", "delivered", "unavailable", "canceled"]
AD_PLATFORMS = ["meta_ads", "google_ads"]
MARKETPLACE_STATUSES = ["delivered", "shipped", "cancelled", "returned"]
CHANNELS = ["olist", "marketplace"]

NEGATIVE_SPEND_TEST = "assert_ad_spend_not_negative"


# Violation queries, one per check kind.


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One violation per row whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """One violation per non-NULL value that occurs more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str], count_name: str = "n") -> DataFrame:
    """One violation per distinct non-NULL value outside ``values``, with its count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """One violation per child row whose non-NULL key has no parent row."""
    parent_keys = parent.select(F.col(field_name).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")


def check_rule(df: DataFrame, violation: Column, columns: Sequence[str]) -> DataFrame:
    """A custom rule: rows where ``violation`` is true, with the given columns."""
    return df.where(violation).select(*columns)


def negative_spend(ad_spend: DataFrame) -> DataFrame:
    """Ad records with spend below zero; zero and NULL pass."""
    return check_rule(
        ad_spend, F.col("spend_brl") < 0, ["ad_record_id", "spend_date", "platform", "campaign_name", "spend_brl"]
    )


# Suites.


@dataclass(frozen=True)
class Check:
    """One declared check. ``parent`` and ``field`` are for relationships,
    ``values`` for accepted values."""

    kind: str
    model: str
    column: str | None
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_field: str | None = None
    name: str | None = None

    @property
    def test(self) -> str:
        if self.name:
            return self.name
        return f"{self.kind}_{self.model}_{self.column}"

    @property
    def depends_on(self) -> list[str]:
        return [self.parent, self.model] if self.parent else [self.model]


def default_suite() -> list[Check]:
    """The 47 checks declared on the models."""
    unique_keys = [
        ("stg_orders", "order_id"),
        ("stg_customers", "customer_id"),
        ("stg_products", "product_id"),
        ("stg_sellers", "seller_id"),
        ("stg_ad_spend", "ad_record_id"),
        ("stg_marketplace_orders", "marketplace_order_id"),
        ("int_order_items", "order_id"),
        ("int_order_payments", "order_id"),
        ("int_orders_enriched", "order_id"),
        ("fct_sales", "sales_date"),
        ("fct_sales_by_channel", "sales_id"),
        ("dim_customers", "customer_unique_id"),
        ("fct_ad_performance", "ad_performance_id"),
    ]
    other_not_null = [
        ("stg_orders", "customer_id"),
        ("stg_order_items", "order_id"),
        ("stg_order_items", "price"),
        ("stg_order_payments", "order_id"),
        ("stg_order_payments", "payment_value"),
        ("stg_ad_spend", "spend_brl"),
        ("stg_marketplace_orders", "order_date"),
        ("stg_marketplace_orders", "gross_amount_brl"),
        ("fct_sales", "orders"),
        ("fct_sales", "items_revenue"),
        ("fct_sales_by_channel", "orders"),
        ("fct_sales_by_channel", "gross_revenue"),
        ("dim_customers", "order_count"),
    ]
    suite = [Check("unique", m, c) for m, c in unique_keys]
    suite += [Check("not_null", m, c) for m, c in unique_keys + other_not_null]
    suite += [
        Check("relationships", "stg_orders", "customer_id", parent="stg_customers", parent_field="customer_id"),
        Check("relationships", "stg_order_items", "order_id", parent="stg_orders", parent_field="order_id"),
        Check("accepted_values", "stg_orders", "order_status", tuple(ORDER_STATUSES)),
        Check("accepted_values", "stg_ad_spend", "platform", tuple(AD_PLATFORMS)),
        Check("accepted_values", "fct_ad_performance", "platform", tuple(AD_PLATFORMS)),
        Check("accepted_values", "stg_marketplace_orders", "status", tuple(MARKETPLACE_STATUSES)),
        Check("accepted_values", "fct_sales_by_channel", "channel", tuple(CHANNELS)),
        Check("custom", "stg_ad_spend", None, name=NEGATIVE_SPEND_TEST),
    ]
    return suite


CUSTOM_RULES: dict[str, Callable[[DataFrame], DataFrame]] = {NEGATIVE_SPEND_TEST: negative_spend}

RESULT_SCHEMA = (
    "ordinal int, test string, kind string, model string, column string, status string, "
    "failing_rows bigint, message string, seconds double"
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames with equal columns, pairing them as a balanced tree.

    Each union is analysed over its whole plan, so a left-deep chain of n
    unions costs n squared on the driver; a balanced tree costs n log n.
    """
    frames = list(frames)
    while len(frames) > 1:
        paired = [a.unionByName(b) for a, b in zip(frames[0::2], frames[1::2])]
        if len(frames) % 2:
            paired.append(frames[-1])
        frames = paired
    return frames[0]


def _violations(check: Check, get: Callable[[str], DataFrame]) -> DataFrame:
    df = get(check.model)
    if check.kind == "accepted_values":
        return check_accepted_values(df, check.column, check.values)
    if check.kind == "custom":
        return CUSTOM_RULES[check.test](df)
    raise ValueError(f"unknown check kind {check.kind}")


def _rows_by_key(columns: Sequence[tuple[str, str]], get: Callable[[str], DataFrame]) -> DataFrame:
    """Per value of a key (NULL is one of them), how many rows of each column have it: ``_rows0``, ``_rows1`` and so on."""
    stacked = [
        get(model).select(F.col(column).alias("_key"), F.lit(source).alias("_source"))
        for source, (model, column) in enumerate(columns)
    ]
    counts = [count_where(F.col("_source") == source).alias(f"_rows{source}") for source in range(len(columns))]
    return union_all(stacked).groupBy("_key").agg(*counts)


def _counts(checks: dict[int, Check], get: Callable[[str], DataFrame]) -> DataFrame:
    """Failing rows of every check, as one plan with few scans of each model.

    A key's unique and not-null checks come from one grouping by it, together with
    the relationships to it: the columns that refer to the key are grouped along
    with it, which counts their NULLs too. The other not-null checks of a model come
    from one aggregate.
    """
    keys = {(c.model, c.column): [(c.model, c.column)] for c in checks.values() if c.kind == "unique"}
    for check in checks.values():
        if check.kind == "relationships":
            parent = (check.parent, check.parent_field)
            keys.setdefault(parent, [parent]).append((check.model, check.column))
    # The grouping that has a column, and its place there.
    places = {column: (key, place) for key, columns in keys.items() for place, column in enumerate(columns)}
    grouped: dict[tuple[str, str | None], dict[int, Column]] = {}
    parts = []
    known = F.col("_key").isNotNull()
    for ordinal, check in checks.items():
        key = (check.model, check.column)
        if check.kind == "unique":
            grouped.setdefault(key, {})[ordinal] = count_where(known & (F.col("_rows0") > 1))
        elif check.kind == "relationships":
            parent = (check.parent, check.parent_field)
            rows = F.col(f"_rows{keys[parent].index(key, 1)}")
            orphans = F.sum(F.when(known & (F.col("_rows0") == 0), rows))
            grouped.setdefault(parent, {})[ordinal] = F.coalesce(orphans, F.lit(0))
        elif check.kind == "not_null" and key in places:
            grouping, place = places[key]
            nulls = F.sum(F.when(~known, F.col(f"_rows{place}")))
            grouped.setdefault(grouping, {})[ordinal] = F.coalesce(nulls, F.lit(0))
        elif check.kind == "not_null":
            grouped.setdefault((check.model, None), {})[ordinal] = count_where(F.col(check.column).isNull())
        else:
            count = _violations(check, get).agg(F.count(F.lit(1)).alias("failing_rows"))
            parts.append(count.select(F.lit(ordinal).alias("ordinal"), "failing_rows"))
    for (model, column), counts in grouped.items():
        df = _rows_by_key(keys[model, column], get) if column else get(model)
        totals = df.agg(*[count.alias(f"c{ordinal}") for ordinal, count in counts.items()])
        rows = [F.struct(F.lit(o).alias("ordinal"), F.col(f"c{o}").alias("failing_rows")) for o in counts]
        parts.append(totals.select(F.inline(F.array(*rows))))
    return union_all(parts)


# Failing rows, error message and seconds of a check.
Outcome = tuple[int | None, str | None, float]


def _outcomes(checks: dict[int, Check], get: Callable[[str], DataFrame]) -> dict[int, Outcome]:
    """The outcome of each check.

    The checks run as one job, whose time they share equally. When it fails,
    each half runs on its own, down to the check that is broken.
    """
    start = time.monotonic()
    try:
        rows = _counts(checks, get).collect()  # one small row per check
    except (PySparkException, Py4JJavaError, KeyError, ValueError) as error:
        if len(checks) > 1:
            entries = list(checks.items())
            half = len(entries) // 2
            return _outcomes(dict(entries[:half]), get) | _outcomes(dict(entries[half:]), get)
        message = (str(error) or type(error).__name__).splitlines()[0]
        return {ordinal: (None, message, time.monotonic() - start) for ordinal in checks}
    share = (time.monotonic() - start) / len(checks)
    return {row["ordinal"]: (row["failing_rows"], None, share) for row in rows}


class SharedModelChecks:
    """Checks on models that suites running at the same time have in common.

    The first suite that makes a check counts its failing rows, and the others take its
    outcome. A check that could not run is tried again by the next suite.
    """

    def __init__(self, names: Iterable[str], get: Callable[[str], DataFrame]):
        self._names = set(names)
        self._get = get
        self._known: dict[Check, Outcome] = {}
        self._lock = threading.Lock()

    def cover(self, check: Check) -> bool:
        """Whether a check reads none but these models."""
        return self._names >= set(check.depends_on)

    def outcomes(self, checks: dict[int, Check]) -> dict[int, Outcome]:
        with self._lock:
            new = {ordinal: check for ordinal, check in checks.items() if check not in self._known}
            found = _outcomes(new, self._get) if new else {}
            self._known |= {new[ordinal]: outcome for ordinal, outcome in found.items() if outcome[0] is not None}
            return {ordinal: found.get(ordinal) or self._known[check] for ordinal, check in checks.items()}


def run_checks(
    spark: SparkSession,
    models: dict[str, DataFrame],
    suite: Iterable[Check] | None = None,
    shared: SharedModelChecks | None = None,
) -> DataFrame:
    """Evaluate a suite: one row per check with its failing-row count.

    ``status`` is ``fail`` above zero, ``pass`` at zero and ``error`` when the
    check cannot run (a missing model or column, or a failure while running).
    ``shared`` has the outcomes of checks that other suites make of the same models.
    """
    checks = dict(enumerate(default_suite() if suite is None else suite, start=1))
    common = {ordinal: check for ordinal, check in checks.items() if shared and shared.cover(check)}
    own = {ordinal: check for ordinal, check in checks.items() if ordinal not in common}
    outcomes = (_outcomes(own, models.__getitem__) if own else {}) | (shared.outcomes(common) if common else {})
    rows = []
    for ordinal, check in checks.items():
        failing, message, seconds = outcomes[ordinal]
        status = "error" if failing is None else "fail" if failing else "pass"
        rows.append((ordinal, check.test, check.kind, check.model, check.column, status, failing, message, seconds))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def check_unique_id(project: str, test: str) -> str:
    """A stable id for a check of a project: ``test.<project>.<name>.<hash>``."""
    digest = hashlib.md5(f"{project}.{test}".encode()).hexdigest()[:10]
    return f"test.{project}.{test}.{digest}"


def as_check_results(results: DataFrame, run_id: int, generated_at: str, project: str, suite: Iterable[Check] | None = None) -> DataFrame:
    """Suite results in the stored check-results layout, one row per check.

    Adds run id, time, project, unique id, name, dependencies and timing
    columns so that a run can be summarised and alerted on like any stored run.
    """
    checks = {i: c for i, c in enumerate(default_suite() if suite is None else suite, start=1)}
    spark = results.sparkSession
    meta = spark.createDataFrame(
        [(o, check_unique_id(project, c.test), [f"model.{project}.{m}" for m in c.depends_on]) for o, c in checks.items()],
        "ordinal int, unique_id string, depends_on array<string>",
    )
    return results.join(F.broadcast(meta), "ordinal", "left").select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(generated_at).alias("generated_at"),
        F.lit(project).alias("project"),
        "unique_id",
        F.col("test").alias("name"),
        F.col("column").alias("column_name"),
        "depends_on",
        "status",
        F.col("failing_rows").alias("failures"),
        F.coalesce(
            "message",
            F.when(F.col("failing_rows") > 0, F.concat(F.lit("Got "), F.col("failing_rows").cast("string"), F.lit(" results, configured to fail if != 0"))),
        ).alias("message"),
        F.col("seconds").alias("execution_time"),
        "ordinal",
    )


# The violation queries stated as plain SQL (DuckDB dialect) over the source
# tables, for testing.

NULL_ITEM_PRICES_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, freight_value
FROM ({STG_ORDER_ITEMS_SQL}) i WHERE price IS NULL
"""

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS n FROM ({STG_ORDERS_SQL}) o
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

UNKNOWN_ORDER_STATUSES_SQL = f"""
SELECT order_status, count(*) AS n FROM ({STG_ORDERS_SQL}) o
WHERE order_status NOT IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered',
                           'unavailable', 'canceled')
GROUP BY order_status
"""

UNKNOWN_AD_PLATFORMS_SQL = f"""
SELECT platform, count(*) AS n FROM ({STG_AD_SPEND_SQL}) s
WHERE platform NOT IN ('meta_ads', 'google_ads') GROUP BY platform
"""

UNKNOWN_MARKETPLACE_STATUSES_SQL = f"""
SELECT status, count(*) AS n FROM ({STG_MARKETPLACE_ORDERS_SQL}) m
WHERE status NOT IN ('delivered', 'shipped', 'cancelled', 'returned') GROUP BY status
"""

ORPHAN_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id FROM ({STG_ORDER_ITEMS_SQL}) i
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({STG_ORDERS_SQL}) o WHERE o.order_id = i.order_id)
"""

ORDERS_WITHOUT_CUSTOMER_SQL = f"""
SELECT order_id, customer_id, order_status, purchased_at FROM ({STG_ORDERS_SQL}) o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({STG_CUSTOMERS_SQL}) c WHERE c.customer_id = o.customer_id)
"""

NEGATIVE_AD_SPEND_SQL = f"""
SELECT ad_record_id, spend_date, platform, campaign_name, spend_brl FROM ({STG_AD_SPEND_SQL}) s
WHERE spend_brl < 0
"""

DUPLICATE_AD_PERFORMANCE_IDS_SQL = f"""
SELECT ad_performance_id, count(*) AS n FROM ({FCT_AD_PERFORMANCE_SQL}) f
WHERE ad_performance_id IS NOT NULL GROUP BY ad_performance_id HAVING count(*) > 1
"""
