"""A fill from source databases: slices, refusals, repeats and texts that CSV endangers."""

from datetime import datetime

from sessionmart import schemas as S
from sessionmart.plans.source_fill import SourceFill

NOON, MIDNIGHT, LATER = datetime(2026, 3, 1, 12, 0, 0, 5), datetime(2026, 3, 2), datetime(2026, 3, 2, 0, 0, 0, 1)


def _session(project, number, at, page="home"):
    return (project, 1, number, True, page, at, at, at)


def _sources(spark, sessions, events):
    return (spark.createDataFrame(sessions, S.SESSIONS), spark.createDataFrame(events, S.EVENTS),
            spark.createDataFrame([(1, "home", NOON)], S.PAGES))


def test_slices_are_refused_whole_and_never_loaded_twice(spark, tmp_path):
    # Made-up names: what CSV could lose or take for something else.
    odd = ["", " a ", "\\N", "\\\\N", 'say "x", y\nz']
    sessions = [_session("shop", n, NOON, page) for n, page in enumerate(odd)]
    sessions += [_session("shop", 10, MIDNIGHT), _session("shop", 11, LATER), _session("blog", 12, LATER),
                 _session("blog", 13, NOON, "p" * 51), _session("blog", 14, NOON)]
    events = [(1, 1, "shop", "view", 1, NOON), (1, 2, "shop", "view", 99, LATER)]
    sources = _sources(spark, sessions, events)
    fill = SourceFill(spark, str(tmp_path))
    fill.run(*sources)

    loaded = {(r.project, r.id): r for r in fill.sessions().collect()}
    assert set(loaded) == {("shop", n) for n in [0, 1, 2, 3, 4, 10]} | {("blog", 12)}
    assert [loaded["shop", n].page_name for n in range(5)] == odd
    assert loaded["shop", 0].updated_at == NOON and loaded["shop", 10].slice_end == MIDNIGHT
    assert {(r.project, r.slice_end.day): r.reasons for r in fill.slices().collect()} == {
        ("shop", 2): [], ("shop", 3): ["unknown_page"], ("blog", 2): ["too_long"], ("blog", 3): []}
    assert [r.id for r in fill.events().collect()] == [1]

    before = sorted(fill.sessions().collect())
    fill.run(*sources)
    assert sorted(fill.sessions().collect()) == before and fill.slices().count() == 4


def test_a_later_slice_brings_the_newer_version(spark, tmp_path):
    fill = SourceFill(spark, str(tmp_path))
    fill.run(*_sources(spark, [_session("shop", 1, NOON)], []))
    fill.run(*_sources(spark, [_session("shop", 1, LATER, "cart")], []))
    assert [(r.page_name, r.slice_end.day) for r in fill.sessions().collect()] == [("cart", 3)]


def test_empty_sources(spark, tmp_path):
    fill = SourceFill(spark, str(tmp_path))
    fill.run(*_sources(spark, [], []))
    assert fill.sessions().count() == fill.slices().count() == 0
