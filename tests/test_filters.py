"""Customer filters on small hand-made rows."""

from __future__ import annotations

from clientele.operators.extras import filter_customers


def test_filters_use_the_usual_value_of_each_customer(spark):
    c360 = spark.createDataFrame(
        [(1, k, 10.0, "low", 0.5) for k in ("a", "b", "c")],
        "company_id long, customer_key string, clv double, value_tier string, churn_score double",
    )
    lines = [("a", "web", "north", None), ("a", "web", "south", None), ("a", "shop", "south", None),
             ("b", "shop", "north", "x"), ("c", None, "north", "x")]
    clean = spark.createDataFrame(
        [(1, *line) for line in lines], "company_id long, customer_key string, marketing_channel string, region string, segment string"
    )

    def found(*lists):
        return sorted((r.customer_key, r.channel, r.region, r.segment) for r in filter_customers(c360, clean, *lists).collect())

    assert found([" WEB", "web"]) == [("a", "web", "south", None)]
    assert found(None, ["north"]) == [("b", "shop", "north", "x"), ("c", None, "north", "x")]
    assert found(["shop"], None, ["x"]) == [("b", "shop", "north", "x")]
    assert len(found()) == 3 and found([]) == []
