"""Visits, clicks and baskets against plain Python on small made-up logs."""

import json
import random
from collections import Counter

from shoppulse.operators import baskets

MINUTE = 60_000
STEPS = ["good_detail", "cart", "trade", "payment"]


def made_up_logs(rng, n=900):
    bodies = []
    for _ in range(n):
        body = {"common": {"mid": rng.choice(["a", "a", "a", "b", "c", ""]), "uid": rng.choice([None, 1, "2"])},
                "ts": 1709600000000 + rng.randrange(700) * 5 * MINUTE + rng.choice([0, 0, 1])}
        item = lambda: {"item": rng.choice(["1", "2", None]), "item_type": rng.choice(["sku_id", "sku_id", "x"])}
        if rng.random() < 0.8:
            body["page"] = rng.choice([{"page_id": rng.choice(STEPS + ["home"]), **item()}] * 9 + [None, 5])
        if rng.random() < 0.4:
            body["displays"] = [rng.choice([{"display_type": rng.choice(["q", None]), "pos_id": rng.choice([1, "2"]), **item()}, 7, None])
                                for _ in range(3)]
        bodies += [json.dumps(body)] * rng.choice([1, 1, 2])
    return bodies


def test_large_orders_are_counted_block_by_block(spark):
    rng = random.Random(3)
    held = {(str(o), str(s)) for o in range(40) for s in rng.sample(range(30), 25 if o == 0 else rng.randrange(6))}
    products = spark.createDataFrame(sorted(held), "order_id string, sku_id string")
    want = Counter((a, b) for o, a in held for p, b in held if o == p and a != b)
    for block in (4, 1000):
        got = {(r.sku_id, r.also_sku_id): r.common_orders for r in baskets.common_orders(products, block).collect()}
        assert got == want
