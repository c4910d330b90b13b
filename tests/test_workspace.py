"""Copies made on the way to a result go once it is written."""

from __future__ import annotations

import pytest

from punchcard.workspace import checkpoint_root, copies_removed, list_subfolders, staged, staged_result


def test_copies_end_with_their_result(spark):
    folders = lambda: {f for f in list_subfolders(spark, f"{checkpoint_root(spark)}/punchcard") if f.startswith("copies-")}
    before = folders()
    first = lambda: staged_result(spark, lambda: staged(spark.range(5), "copies-a").union(staged(spark.range(2), "copies-b")), "copies-first")
    second = staged_result(spark, lambda: first().where("id > 0"), "copies-second")
    assert sorted(r.id for r in second.collect()) == [1, 1, 2, 3, 4]
    assert [f.rsplit("-", 1)[0] for f in folders() - before] == ["copies-second"]


def test_copies_end_with_a_failed_block_and_others_stay(spark):
    kept = staged(spark.range(3), "copies-kept")
    with pytest.raises(ZeroDivisionError), copies_removed(spark):
        lost = staged(kept, "copies-lost")
        1 / 0
    assert kept.count() == 3
    assert not any(f.startswith("copies-lost") for f in list_subfolders(spark, f"{checkpoint_root(spark)}/punchcard"))
    assert lost.columns == ["id"]
