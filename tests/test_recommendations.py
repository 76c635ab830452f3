"""Recommended items: complete lists of new items, and better than chance for users held out by date."""

from __future__ import annotations

from collections import Counter, defaultdict

from conftest import data_dir

from eventlake.plans.recommendations import recommend_items

AS_OF = "2025-03-08"


def test_lists_hold_new_items_that_users_go_on_to_order(spark):
    silver = spark.read.parquet(data_dir("sf0.1") + "/silver_events.parquet")
    events = [(row.user_id, row.item_id, row.event_type == "item_ordered", str(row.date) < AS_OF) for row in silver.collect()]
    known = {item for _, item, _, before in events if before}
    ordered, later = defaultdict(set), defaultdict(set)
    for user, item, order, before in events:
        ordered[user].update([item] if order and before else [])
        later[user].update([item] if order and not before else [])
    found = defaultdict(list)
    for row in sorted(recommend_items(silver, AS_OF).collect()):
        found[row.user_id].append((row.rank, row.item_id, row.score))
    assert found.keys() == {user for user, _, _, before in events if before}
    for user, rows in found.items():
        items = [item for _, item, _ in rows]
        assert [rank for rank, _, _ in rows] == list(range(1, 11)) and len(set(items)) == 10
        assert not set(items) & ordered[user] and set(items) <= known
        assert [score for *_, score in rows] == sorted((score for *_, score in rows), reverse=True)
    assert len({tuple(item for _, item, _ in rows) for rows in found.values()}) > len(found) / 10

    buyers = [user for user in found if later[user] - ordered[user]]
    top = [item for item, _ in Counter(item for items in ordered.values() for item in items).most_common(500)]
    plain = sum(bool((later[user] - ordered[user]) & set([item for item in top if item not in ordered[user]][:10])) for user in buyers)
    learned = sum(bool((later[user] - ordered[user]) & {item for _, item, _ in found[user]}) for user in buyers)
    assert len(buyers) > 100 and learned >= 0.8 * plain


def test_users_who_ordered_everything_get_what_is_left(spark):
    columns = "user_id int, item_id int, event_type string, category string, date string"
    rows = [(1, item, "item_ordered", "toys", "2025-03-01") for item in range(30)] + [(2, 30, "item_viewed", "books", "2025-03-01")]
    found = recommend_items(spark.createDataFrame(rows, columns).selectExpr("* EXCEPT (date)", "CAST(date AS date) AS date"), AS_OF).collect()
    assert [row.item_id for row in found if row.user_id == 1] == [30]
    assert sum(row.user_id == 2 for row in found) == 10
