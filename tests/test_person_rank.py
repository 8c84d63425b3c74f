"""Ranks of people in the co-credit graph. The cast is made up."""

from __future__ import annotations

import pytest

from marquee.plans.graph import person_rank
from tests.test_browse_fetches_and_upkeep import Tables


def test_ranking_holds_a_row_per_cast_entry_not_per_pair(spark, monkeypatch):
    kind, sizes = type(spark.range(1)), []
    checkpoint = kind.checkpoint

    def noted(df, *args, **options):
        out = checkpoint(df, *args, **options)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(kind, "checkpoint", noted)
    cast = [(f"nm{i:02}", "tt1", None) for i in range(40)] + [("alone", "tt2", None)]
    ranks = {r.person_id: r.score for r in person_rank(Tables(spark, movie_cast=cast)).collect()}
    assert ranks == {f"nm{i:02}": pytest.approx(1 / 40) for i in range(40)}
    assert max(sizes) <= len(cast)
