"""Test streaming queries by restarting them between input batches, once after a simulated crash."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from citelapse.streaming import ingest, live_links, monitors
from tests.brute_force import Model
from tests.events import feed, to_hours_since_start
from tests.frames import collect_multiset, collect_by_key

HOUR_US = 3_600_000_000


class StreamFolders:
    """Landing and output directories for the stream under test."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.citations, self.dates, self.output = (
            str(root / n) for n in ("in", "dates", "out")
        )
        for name in ("in", "dates"):
            (root / name).mkdir()

    def land_lines(self, citations=(), dates=()):
        for name, content in (("in", citations), ("dates", dates)):
            folder = self.root / name
            path = folder / f"{len(list(folder.iterdir()))}.txt"
            path.write_text("".join(line + "\n" for line in content))

    def land_events(self, citations=(), dates=()):
        feed(self.spark, "citation_feed", citations).write.mode("append").parquet(
            self.citations
        )
        feed(self.spark, "date_feed", dates).write.mode("append").parquet(self.dates)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self.root / "out" / "_checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.fixture
def landing(spark, tmp_path):
    return StreamFolders(spark, tmp_path)


def make_unreadable(df):
    """Return a DataFrame that raises when evaluated.

    Only the first batch should read static tables. Later batches look up their own keys.
    """
    return df.repartition(2).filter(F.raise_error(F.rand().cast("string")).isNull())


def test_each_line_is_loaded_exactly_once(spark, landing):
    landing.land_lines(["# header", "1\t2", ""])
    ingest.start_citation_load(
        spark, landing.citations, landing.output
    ).awaitTermination()
    landing.forget_last_commit()
    landing.land_lines(["1\t2", "3"])
    ingest.start_citation_load(
        spark, landing.citations, landing.output
    ).awaitTermination()
    counts_df = ingest.count_loaded_citations(spark, landing.output)
    assert collect_by_key(counts_df, 2) == {(1, 2): 2, (None, None): 1, (3, None): 1}


def test_new_citations_are_emitted_exactly_once(spark, landing):
    static_df = Model([(1, 2), (None, 5)], []).edge_frame(spark)
    first_batch = [
        (1, 1, 2, 0, 0),
        (2, 2, 1, None, 0),
        (3, 4, 4, 0, 0),
        (4, None, 5, 0, 0),
    ]
    landing.land_events(first_batch * 2)
    ingest.start_new_citations(
        spark, landing.citations, static_df, landing.output
    ).awaitTermination()
    landing.forget_last_commit()
    landing.land_events([*first_batch, (5, 2, 1, 0, 9000), (6, 7, 8, 0, 9000)])
    static_df = make_unreadable(static_df)
    ingest.start_new_citations(
        spark, landing.citations, static_df, landing.output
    ).awaitTermination()
    emitted_df = ingest.read_new_citations(spark, landing.output)
    assert collect_multiset(emitted_df) == Counter([(2, 1), (4, 4), (7, 8)])


def test_citations_are_buffered_until_dated_and_updated_by_late_dates(spark, landing):
    static_df = Model([], [(1, 1995), (2, 1999), (3, None)]).date_frame(spark)

    def run_stream():
        live_links.start_live_links(
            spark, landing.citations, landing.dates, static_df, landing.output
        ).awaitTermination()
        live_df = to_hours_since_start(
            live_links.read_live_links(spark, landing.output), "live_at"
        )
        return collect_by_key(live_df), set(
            collect_by_key(live_links.read_waiting_citations(spark, landing.output))
        )

    citations = [(1, 2, 1, 0, 10), (2, 3, 1, 0, 10), (3, 4, 1, 0, 10), (4, 9, 1, 0, 10)]
    invalid_citations = [(5, 1, 1, 0, 10), (6, None, 1, 0, 10)]
    landing.land_events(
        citations + invalid_citations, [(1, 4, "2003", 0, 30), (2, 3, "soon", 0, 1)]
    )
    assert run_stream() == ({1: (2, 1, 1999, 10), 3: (4, 1, 2003, 30)}, {2, 4})
    landing.forget_last_commit()
    late_dates = [(3, 3, "2001", 0, 50), (4, 2, "1990", 0, 60), (5, 4, "2004", 0, 20)]
    landing.land_events(citations[3:], late_dates)
    static_df = make_unreadable(static_df)
    assert run_stream() == (
        {1: (2, 1, 1995, 10), 2: (3, 1, 2001, 50), 3: (4, 1, 2003, 20)},
        {4},
    )


def test_late_events_are_counted_by_event_date(spark, landing):
    first_batch = [
        (1, 1, 2, 0, 24),
        (2, None, None, 23, 48),
        (3, 1, 2, None, 5),
        (4, 1, 2, 30, 29),
    ]
    landing.land_events(first_batch * 2)
    monitors.start_feed_lateness(
        spark, landing.citations, landing.output
    ).awaitTermination()
    landing.forget_last_commit()
    landing.land_events([*first_batch, (5, 1, 2, 1, 2001)])
    monitors.start_feed_lateness(
        spark, landing.citations, landing.output
    ).awaitTermination()
    assert collect_by_key(monitors.read_feed_lateness(spark, landing.output)) == {
        date(2003, 3, 3): (3, 2, 2000 * HOUR_US),
        date(2003, 3, 4): (1, 0, -HOUR_US),
    }


def test_late_events_update_past_weekly_rankings(spark, landing):
    def run_stream():
        monitors.start_trending_papers(
            spark, landing.citations, landing.output, k=2
        ).awaitTermination()
        return collect_by_key(monitors.read_trending_papers(spark, landing.output), 2)

    week = date(2003, 3, 3)
    previous_week = date(2003, 2, 24)
    ignored_events = [(1, 9, 9, 0, 0), (2, None, 9, 0, 0), (3, 5, 9, None, 0)]
    landing.land_events(
        [*ignored_events, (4, 1, 7, 0, 0), (5, 1, 8, 0, 0), (6, 1, 9, 0, 0)]
    )
    assert run_stream() == {(week, 1): (7, 1), (week, 2): (8, 1)}
    landing.forget_last_commit()
    landing.land_events([(7, 2, 9, 167, 900), (8, 1, 8, 5, 900), (9, 1, 8, -1, 900)])
    assert run_stream() == {
        (week, 1): (9, 2),
        (week, 2): (7, 1),
        (previous_week, 1): (8, 1),
    }
