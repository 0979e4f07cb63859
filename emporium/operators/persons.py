"""What is known of each person over time: who they are, where they lived, and whether they still buy and will buy again."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import add_months, month_offset, pct
from emporium.operators.components import connected_components
from emporium.operators.marts import person_active_months
from emporium.operators.ranking import neighbour_within
from emporium.session import cut_lineage

ATTRIBUTES = ("customer_zip_code_prefix", "customer_state", "customer_segment")
# The time in which a buyer may come back, and the least buyers from which a model is trained.
HORIZON_DAYS, LEAST_BUYERS = 365, 100
# A customer counts as active for so many months, that of the order included.
ACTIVE_MONTHS = 12
# What rows of one person can share: the record id, the person id, or name and zip prefix.
RECORD, PERSON, HOME = range(3)


def dim_customer_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person and unbroken period with the same zip prefix, state and segment.

    Each order shows the attributes of its customer record at the purchase time. Of several
    at one time the largest counts. The last period of a person has no end. A person with
    very many orders is spread over several tasks.
    """
    known = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id", F.struct(*ATTRIBUTES).alias("now"))
    seen = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", F.col("order_purchase_timestamp").alias("valid_from"))
    moments = seen.join(known, "customer_id").groupBy("customer_unique_id", "valid_from").agg(F.max("now").alias("now"))
    with_earlier = neighbour_within(moments, "customer_unique_id", "valid_from", "now", "earlier")
    # ``earlier`` wraps the value, so a first row differs from one whose attributes are all NULL.
    starts = with_earlier.where(F.col("earlier").isNull() | ~F.col("earlier.value").eqNullSafe(F.col("now"))).drop("earlier")
    periods = neighbour_within(starts, "customer_unique_id", "valid_from", "valid_from", "later", following=True)
    return periods.select("customer_unique_id", "valid_from", F.col("later.value").alias("valid_to"), *[F.col(f"now.{c}").alias(c) for c in ATTRIBUTES])


def _buyers(purchases: DataFrame, days_back: int, last_day) -> DataFrame:
    """Everyone who had bought by the day ``days_back`` before ``last_day``, what was known then, and whether they came back."""
    day = F.date_sub(F.lit(last_day), days_back)
    before, after = F.col("day") <= day, (F.col("day") > day) & (F.col("day") <= F.date_add(day, HORIZON_DAYS))
    found = purchases.groupBy("customer_unique_id").agg(
        F.count_distinct(F.when(before, F.col("order_id"))).alias("orders_before"),
        F.datediff(day, F.max(F.when(before, F.col("day")))).alias("since_last"),
        F.datediff(day, F.min(F.when(before, F.col("day")))).alias("since_first"),
        F.count_distinct(F.when(before & (F.col("day") > F.date_sub(day, HORIZON_DAYS)), F.col("order_id"))).alias("orders_last_year"),
        F.max(after.cast("int")).alias("reordered"),
    )
    return found.where(F.col("since_last").isNotNull())


def repurchase_probability(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """For every buyer of a year ago: the orders until then, the chance of another one within a year, and whether it came.

    A logistic model learns from the year before, for which the outcome was known by then:
    nothing later goes into it. With few buyers or a single outcome, the chance is the share
    that came back in that year, one half if nobody had bought yet.
    """
    known = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id").distinct()
    dated = orders.where((F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull())
    bought = dated.select("customer_id", "order_id", F.col("order_purchase_timestamp").cast("date").alias("day"))
    purchases = cut_lineage(bought.join(known, "customer_id").select("customer_unique_id", "order_id", "day").distinct())
    last_day = purchases.agg(F.max("day")).first()[0]
    past, now = (_buyers(purchases, HORIZON_DAYS * years, last_day) for years in (2, 1))
    result = ("customer_unique_id", "orders_before", "reordered", "probability")
    buyers, returned = past.agg(F.count(F.lit(1)), F.sum("reordered")).first()
    if buyers < LEAST_BUYERS or returned in (0, buyers):
        return now.withColumn("probability", F.lit(returned / buyers if buyers else 0.5)).select(*result)

    traits = {
        "frequency": F.log1p("orders_before"), "recent": F.log1p("orders_last_year"), "recency": F.log1p("since_last"), "age": F.log1p("since_first"),
        "pace": F.col("orders_before") / (F.col("since_first") + 30), "overdue": F.col("since_last") * F.col("orders_before") / (F.col("since_first") + 30),
    }
    vectors = VectorAssembler(inputCols=list(traits), outputCol="traits")
    model = LogisticRegression(featuresCol="traits", labelCol="reordered", regParam=1e-3).fit(vectors.transform(past.withColumns(traits)))
    scored = model.transform(vectors.transform(now.withColumns(traits)).drop("probability"))
    return scored.withColumn("probability", vector_to_array("probability")[1]).select(*result)


def trailing_year_customers(customer_orders: DataFrame) -> DataFrame:
    """Per month: persons with a delivered order in the last twelve months, and those gained, won back and lost.

    Each active month of a person counts in the month itself, if the person was not active
    before, and a year later, if no order follows until then. Everything after that works on
    one row per month.
    """
    months = F.transform("months", lambda m, i: F.struct(m.alias("month"), F.get("months", i - 1).alias("earlier"), F.get("months", i + 1).alias("later")))
    bought = person_active_months(customer_orders).select(F.inline(months))
    back = F.coalesce(month_offset("month", "earlier") > ACTIVE_MONTHS, F.lit(False))
    lost = F.coalesce(month_offset("later", "month") > ACTIVE_MONTHS, F.lit(True))
    event = lambda month, new, returned, gone, orders: F.struct(
        month.alias("month"), new.cast("int").alias("new"), returned.cast("int").alias("returned"), gone.cast("int").alias("lost"), F.lit(orders).alias("orders")
    )
    no = F.lit(0)
    events = F.array(event(F.col("month"), F.col("earlier").isNull(), back, no, 1), event(add_months("month", ACTIVE_MONTHS), no, no, lost, 0))
    counts = bought.select(F.inline(events)).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("new", "returned", "lost", "orders")])

    # From here on there is one row per calendar month.
    in_time = Window.orderBy("month")
    last = F.max(F.when(F.col("orders") > 0, F.col("month"))).over(Window.partitionBy())
    known = counts.withColumn("last", last).where(F.col("month") <= F.col("last")).withColumn("next", F.lead("month").over(in_time))
    until = F.coalesce(add_months("next", -1), F.col("month"))
    filled = known.withColumn("purchase_month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    here = F.col("purchase_month") == F.col("month")
    filled = filled.select("purchase_month", *[F.when(here, F.col(c)).otherwise(0).alias(f"{c}_customers") for c in ("new", "returned", "lost")])
    in_time = Window.orderBy("purchase_month")
    gained = F.col("new_customers") + F.col("returned_customers") - F.col("lost_customers")
    active = filled.withColumn("active_customers", F.sum(gained).over(in_time))
    churn = pct("lost_customers", F.lag("active_customers").over(in_time))
    return active.select("purchase_month", "active_customers", "new_customers", "returned_customers", "lost_customers", churn.alias("churn_rate_pct"))


def customer_identity_links(customers: DataFrame) -> DataFrame:
    """One row per customer record: the person behind it, with the number of their records and of their known ids.

    Records belong together when they share the record id, the person id, or both name and
    zip prefix, also through other records. Missing and blank names or prefixes link nothing.
    Rows are numbered, and each is linked to the first row with the same value, so a value
    shared by very many rows adds one link for each, and one that nobody shares adds none.
    """
    filled = lambda c: F.trim(F.col(c)) != ""
    at_home = F.when(
        filled("customer_name") & filled("customer_zip_code_prefix"),
        F.sha2(F.to_json(F.array("customer_name", "customer_zip_code_prefix")), 256),
    )
    value = lambda kind, c: F.struct(F.lit(kind).alias("kind"), c.alias("value"))
    values = F.array(value(RECORD, F.col("customer_id")), value(PERSON, F.col("customer_unique_id")), value(HOME, at_home))
    # Stored, as the numbers must stay the same.
    rows = customers.where(F.col("customer_id").isNotNull()).select(F.monotonically_increasing_id().alias("row"), values.alias("values"))
    shown = cut_lineage(rows.select("row", F.inline("values")).where("value IS NOT NULL"))
    first = shown.groupBy("kind", "value").agg(F.min("row").alias("first"))
    others = shown.join(first, ["kind", "value"]).where(F.col("row") != F.col("first"))
    linked = connected_components(others.select("row", "first"), "row", "first")

    # The first row with a value stands for it.
    known = first.where(F.col("kind") != HOME).join(linked, F.col("first") == F.col("node"), "left")
    known = known.select("kind", F.when(F.col("kind") == RECORD, F.col("value")).alias("customer_id"), F.coalesce("component", "first").alias("component"))
    persons = known.groupBy("component").agg(
        F.min("customer_id").alias("person_id"), F.count(F.when(F.col("kind") == RECORD, 1)).alias("person_records"), F.count(F.when(F.col("kind") == PERSON, 1)).alias("known_ids")
    )
    found = known.where(F.col("kind") == RECORD).join(persons, "component").select("customer_id", "person_id", "person_records", "known_ids")
    # Records without an id link nothing and share one row.
    nameless = customers.where(F.col("customer_id").isNull()).select("customer_id", F.col("customer_id").alias("person_id"), F.lit(1).cast("bigint").alias("person_records"), F.lit(0).cast("bigint").alias("known_ids"))
    return found.unionByName(nameless.distinct())
