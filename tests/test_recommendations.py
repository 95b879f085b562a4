"""Campaign attribution and products bought together, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from starmart.plans.recommendations import last_before, products_bought_together, url_parameter


def test_url_parameter(spark):
    cases = {
        "/p/1?utm_campaign=may": "may", "/p/1?a=b&utm_campaign=&utm_campaign=x%20y&utm_campaign=z": "x%20y",
        "/p/1?UTM_campaign=may": None, "/p/1#?utm_campaign=may": None, "/p/1?utm_campaign=a?b=c#d": "a?b=c",
        "/p/1": None, "": None, None: None, "/?utm_campaign": None, "/?xutm_campaign=1": None,
    }
    df = spark.createDataFrame(list(cases.items()), "url string, want string").withColumn("got", url_parameter("url", "utm_campaign"))
    assert df.where("not (got <=> want)").collect() == []


def test_last_before_matches_a_plain_search_with_a_hot_key(spark):
    rng, start = random.Random(3), dt.datetime(2025, 1, 1)
    moment = lambda: start + dt.timedelta(hours=rng.randrange(24 * 20))
    # Half of all rows belong to one customer.
    who = lambda: rng.choice([7, 7, 7, 1, 2, None])
    seen = [(who(), rng.choice([moment(), moment(), None]), rng.choice(["a", "b", "é", None])) for _ in range(300)]
    asked = [(i, who(), rng.choice([moment()] * 9 + [None])) for i in range(400)]
    got = last_before(
        spark.createDataFrame(asked, "id long, customer long, at timestamp_ntz"),
        spark.createDataFrame(seen, "customer long, at timestamp_ntz, value string"), "customer", "at", "value",
    ).collect()
    assert len(got) == len(asked)
    for row in got:
        past = [(at, v) for c, at, v in seen if None not in (c, at, v, row.at) and c == row.customer and at <= row.at]
        assert row.value == (max(past)[1] if past else None)


def test_products_bought_together_matches_a_plain_count(spark):
    rng = random.Random(4)
    lines = [(rng.randrange(120), rng.choice([3, 3, *range(25)])) for _ in range(500)] + [(5, None), (None, 3)]
    items = spark.createDataFrame(lines, "order_id long, product_id long")
    got = products_bought_together(items, spark.range(100).select(F.col("id").alias("order_id")))
    baskets = defaultdict(set)
    for order, product in lines:
        if order is not None and order < 100 and product is not None:
            baskets[order].add(product)
    shared = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    own = Counter(product for basket in baskets.values() for product in basket)
    want = set()
    for product in own:
        best = sorted((-n, other) for (one, other), n in shared.items() if one == product)[:10]
        want |= {(product, rank, other, -n, -n / own[product]) for rank, (n, other) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want
