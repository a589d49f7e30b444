"""Common buyers and linked accounts against plain counts. Rows are made up, apart from the logins."""

import random
from collections import Counter
from itertools import combinations

from eventide.plans.logins import linked_accounts
from eventide.plans.shopping import common_buyers


def test_common_buyers_with_one_who_bought_everything(spark):
    rng = random.Random(1)
    items = {user: set(rng.sample(range(300), rng.randint(1, 12))) for user in range(200)} | {999: set(range(300))}
    want = Counter(pair for bought in items.values() for pair in combinations(sorted(bought), 2))
    bought = spark.createDataFrame([(u, i) for u, of in items.items() for i in of], "user_id LONG, item_id LONG")
    for block in (7, 1000):
        assert {tuple(r)[:2]: r.buyers for r in common_buyers(bought, block).collect()} == want


def test_linked_accounts_equal_a_plain_search(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        users, ips = {}, {}
        for r in spark.read.parquet(f"{folder}/logins.parquet").where("event_type = 'success' AND ip != ''").collect():
            users.setdefault(r.user_id, set()).add(r.ip)
            ips.setdefault(r.ip, set()).add(r.user_id)
        want = {}
        for start in users:
            group, waiting = {start}, [start]
            while start not in want and waiting:
                for ip in users[waiting.pop()]:
                    waiting += ips[ip] - group
                    group |= ips[ip]
            if start not in want:
                of = len(set().union(*(users[u] for u in group)))
                want |= {u: (min(group), len(group), of) for u in group}
        assert {r.user_id: tuple(r)[1:] for r in linked_accounts(spark, folder).collect()} == want
