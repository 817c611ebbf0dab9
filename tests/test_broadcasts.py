"""Data that scales with the exports is never broadcast, regardless of Spark's size estimate."""

from shortlist.operators import history, joins, matching, pairs
from shortlist.operators.exports import flatten_candidacies
from shortlist.plans import refresh
from shortlist.queries.matching import history_backfill
from shortlist.session import materialize
from tests.helpers import at, executed_plan


def uses_broadcast(df):
    initial_plan = df._jdf.queryExecution().executedPlan().toString()
    return "BroadcastExchange" in initial_plan + executed_plan(df)


def test_splitting_large_exports_into_deliveries_avoids_broadcast(awkward, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 0)
    for delivery in awkward.exports().first_and_later():
        assert not uses_broadcast(delivery.stacked())


def test_applying_large_delivery_avoids_broadcast(
    spark, awkward, tmp_path, monkeypatch
):
    broadcasts, original_stored = [], refresh.stored

    def stored_spy(changes, purpose):
        broadcasts.append(uses_broadcast(changes))
        return original_stored(changes, purpose)

    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(refresh, "stored", stored_spy)
    changes = refresh.PairTable(spark, str(tmp_path)).apply(
        awkward.exports(), awkward.words
    )
    assert broadcasts == [False] and not changes.isEmpty()


def test_building_training_pairs_avoids_broadcast(awkward):
    exports = awkward.exports()
    candidacies = materialize(flatten_candidacies(exports.prospects))
    assert not uses_broadcast(pairs.training_pairs(candidacies, exports, awkward.words))


def test_ranking_candidacies_avoids_broadcast(awkward, model):
    assert not uses_broadcast(matching.rank_candidacies(awkward.exports(), model))


def test_building_historical_traffic_avoids_broadcast(awkward, model):
    exports = awkward.exports()
    candidacies = history.get_historical_candidacies(exports, awkward.words)
    numbered = materialize(history.assign_request_ids(candidacies, None, at(0), 1))
    traffic = history.build_historical_traffic(candidacies, numbered, exports, model)
    assert not uses_broadcast(traffic)
    assert traffic.filter("request_id IS NOT NULL").count() == candidacies.count() > 0


def test_backfill_joins_scores_and_feedback_without_broadcast(spark, awkward_dir):
    assert not uses_broadcast(history_backfill(spark, awkward_dir))
