"""Which products a customer will buy again in their next order."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["share", "orders_since", "log_times", "log_orders"]
TRAINING, LATEST, NEXT = "training", "latest", "next"


def purchase_candidates(lines: DataFrame) -> DataFrame:
    """One row per customer, target order and product bought before the target.

    Targets are the customer's ``latest`` order, the unseen ``next`` one and,
    for ``training``, the order before the latest.  ``bought`` tells whether
    the target has the product (NULL for ``next``).  All features come from
    orders before the target.  Per customer only the distinct positions of
    their orders are gathered, never their lines.
    """
    purchases = lines.select("user_id", "product_id", "order_number").distinct()
    places = F.sort_array(F.collect_set("order_number"), asc=False)
    customers = lines.groupBy("user_id").agg(places.alias("places"))
    number = F.col("order_number")
    targets, columns = [], []
    for skipped, target in enumerate((NEXT, LATEST, TRAINING)):
        # the target is the customer's order number ``skipped`` from the end; ``next`` comes after all
        at = F.get("places", F.lit(skipped - 1)) if skipped else None
        earlier = number < at if skipped else F.lit(True)
        columns += [
            F.count_if(earlier).alias(f"{target}_times"),
            F.max(F.when(earlier, number)).alias(f"{target}_last"),
            (F.max((number == at).cast("int")) if skipped else F.lit(None).cast("int")).alias(f"{target}_bought"),
            F.first(F.get("places", F.lit(skipped))).alias(f"{target}_before"),
            (F.first(F.size("places")) - skipped).alias(f"{target}_orders"),
        ]
        fields = {"times_bought": "times", "last_bought": "last", "bought": "bought", "before": "before", "orders": "orders"}
        targets.append(F.struct(F.lit(target).alias("target"), *[F.col(f"{target}_{c}").alias(name) for name, c in fields.items()]))
    counted = purchases.join(customers, "user_id").groupBy("user_id", "product_id").agg(*columns)
    rows = counted.select("user_id", "product_id", F.inline(F.array(*targets))).where("times_bought > 0")
    return rows.select(
        "user_id", "target", "product_id", "times_bought", "last_bought", "bought",
        (F.col("times_bought") / F.col("orders")).alias("share"),
        F.log1p(F.col("before") - F.col("last_bought")).alias("orders_since"),
        F.log1p("times_bought").alias("log_times"),
        F.log1p("orders").alias("log_orders"),
    )


def fit_next_orders(candidates: DataFrame) -> PipelineModel | None:
    """A logistic regression of ``bought`` fitted on the ``training`` targets; None if there are none."""
    training = candidates.where(F.col("target") == TRAINING).select(*FEATURES, "bought")
    if training.isEmpty():
        return None
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="bought")]
    return Pipeline(stages=stages).fit(training)


def next_order_probabilities(candidates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``latest`` and ``next`` candidates with the probability that the target has the product.

    Without a model it is the share of earlier orders that had the product.
    """
    asked = candidates.where(F.col("target") != TRAINING)
    if model is None:
        scored = asked.withColumn("chance", F.col("share"))
    else:
        scored = model.transform(asked).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("user_id", "target", "product_id", "times_bought", "last_bought", "bought", F.col("chance").alias("probability"))
