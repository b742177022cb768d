"""Feedback presses find the card they answer.  Events are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from mise.plans.feedback import answered_cards, feedback_rates

START = dt.datetime(2026, 1, 1)


def test_each_press_belongs_to_the_latest_earlier_card(spark):
    rng = random.Random(4)
    at = lambda: START + dt.timedelta(hours=rng.randint(0, 90))
    cards = [(i, f"u{rng.randint(0, 2)}", rng.randint(1, 3), at(), rng.randint(1, 5), rng.random() < 0.5)
             for i in range(150)]
    presses = [(1000 + i, f"u{rng.randint(0, 3)}", rng.randint(1, 4), rng.choice([1, 5]), at())
               for i in range(200)]
    shown = spark.createDataFrame(cards, "event_id long, user_id string, recipe_id long, "
                                         "shown_at timestamp, rank int, preferred boolean")
    feedback = spark.createDataFrame(presses, "event_id long, user_id string, recipe_id long, "
                                              "rating int, rated_at timestamp")
    newest = {}
    for event, user, recipe, rating, when in presses:
        earlier = [(c[3], c[0]) for c in cards if c[1] == user and c[2] == recipe and c[3] <= when]
        if earlier:
            card = max(earlier)[1]
            newest[card] = max(newest.get(card, (START - dt.timedelta(1), 0, 0)), (when, event, rating))
    got = {r.search_id: r.rating for r in answered_cards(shown, feedback).collect()}
    assert got == {card: best[2] for card, best in newest.items()}
    rates = feedback_rates(shown, feedback).collect()
    assert sum(r.shown for r in rates) == 150
    assert sum(r.liked for r in rates) == sum(v == 5 for v in got.values())
    assert sum(r.ordinary for r in rates) == sum(v == 1 for v in got.values())
