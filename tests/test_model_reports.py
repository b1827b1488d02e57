"""Quality reports and side outputs of fitted models."""

import pytest

from gearbox.plans import ratings


def test_unrated_items_are_new_to_the_owner(spark, sf0001):
    train, _, items = ratings.factorization_split(spark, sf0001)
    best = ratings.top_unrated(ratings.fit_als(train), train, items)
    assert best.join(train, ["owner_id", "item_key"]).count() == 0
    assert best.groupBy("owner_id").count().agg({"count": "max"}).first()[0] <= 5
