"""The forecast-scoring stream waits for index rows and follows restatements.

All rows are made up for the test: one index over five weekdays and one run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from tickweave.plans import forecasts as FC
from tickweave.sources import landing
from tickweave.sources.schemas import FORECASTS, INDEX_LEVELS
from tickweave.streaming import landing as SL

UTC = dt.timezone.utc
D = [dt.date(2024, 1, 29) + dt.timedelta(days=i) for i in range(5)]  # Mon..Fri, month edge


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 2, day, 12, tzinfo=UTC)


def _levels(spark, rows):
    return spark.createDataFrame(
        [("TST", d, c, c, c, c, 1, t) for d, c, t in rows], INDEX_LEVELS
    )


def _forecasts(spark, rows):
    return spark.createDataFrame(
        [(fid, "run1", "TST", d, p, q, t) for fid, d, p, q, t in rows], FORECASTS
    )


def test_scores_appear_once_both_index_rows_arrived(spark):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "score-law", uuid.uuid4().hex[:8])
    fsrc, lsrc = f"{root}/f", f"{root}/l"
    paths = dict(
        forecasts_path=f"{root}/ft",
        levels_path=f"{root}/lt",
        scored_path=f"{root}/st",
        checkpoint_path=f"{root}/chk",
    )
    forecasts = [
        (1, D[0], 0.01, 0.6, _ts(1)),
        (2, D[1], -0.01, 0.4, _ts(1)),
        (3, D[2], 0.02, 0.5, _ts(1)),
        (4, D[3], 0.00, 0.7, _ts(1)),
        (5, D[2], 0.03, 0.9, _ts(2)),  # rewritten later with a new id
    ]
    first_levels = [(D[0], 100.0, _ts(1)), (D[2], 103.0, _ts(1))]
    later_levels = [
        (D[1], 101.0, _ts(1)),
        (D[3], 99.0, _ts(1)),
        (D[2], 102.0, _ts(3)),  # restated close
        (D[4], 100.0, _ts(1)),
    ]

    def run():
        SL.start_scoring(
            SL.file_stream(spark, fsrc, "forecasts", 1),
            SL.file_stream(spark, lsrc, "index_levels", 1),
            **paths,
        ).awaitTermination()

    _forecasts(spark, forecasts).coalesce(1).write.parquet(fsrc)
    _levels(spark, first_levels).coalesce(1).write.parquet(lsrc)
    run()
    early = {r.date: r for r in SL.read_scored(spark, paths["scored_path"]).collect()}
    # D[0] pairs with D[2] for now (the next stored index date).
    assert set(early) == {D[0]}
    _levels(spark, later_levels).coalesce(1).write.mode("append").parquet(lsrc)
    run()
    got = sorted(tuple(r) for r in SL.read_scored(spark, paths["scored_path"]).collect())
    all_levels = _levels(spark, first_levels + later_levels)
    expect = FC.scored_forecasts(
        landing.clean_view(landing.winners(_forecasts(spark, forecasts), landing.FORECASTS), landing.FORECASTS),
        landing.clean_view(landing.winners(all_levels, landing.INDEX_LEVELS), landing.INDEX_LEVELS),
    )
    assert got == sorted(tuple(r) for r in expect.collect())
    by_date = {r[2]: r for r in got}
    assert abs(by_date[D[0]][3] - 0.01) < 1e-12
    assert by_date[D[2]][4] == 0.03 and by_date[D[2]][7] == 0.9
    assert D[4] not in by_date
