"""Price history equals a per-link sort of the product records done in plain Python."""

import os
from itertools import groupby

from trawl.plans import products


def test_price_history_matches_sorted_captures(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    pages = products.product_pages(products._shop_pages(spark, base))
    recs = products.product_records(pages).select("link", "page_id", "fetched_at", "price").collect()
    want = []
    for link, group in groupby(sorted(recs, key=lambda r: (r.link, r.fetched_at, r.page_id)), key=lambda r: r.link):
        prev = None
        for r in group:
            changed = prev is not None and prev.price != r.price
            want.append((link, r.page_id, r.fetched_at, r.price, prev.price if prev else None,
                         prev.page_id if prev else None, changed))
            prev = r
    got = sorted(map(tuple, products.product_price_history(spark, base).collect()), key=lambda t: (t[0], t[1]))
    assert got == sorted(want, key=lambda t: (t[0], t[1]))
    assert any(t[6] for t in got)  # some products changed price between captures
