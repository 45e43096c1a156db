import pyarrow.parquet as pq

from compare import assert_same, rows_of, same_rows
from tidewater.plans import listings
from tidewater.streaming import jobs


def _split_by(base, table, column, parts, folder):
    """Land ``table`` as several files ordered by ``column`` to drive several micro-batches."""
    t = pq.read_table(f"{base}/{table}.parquet").sort_by(column)
    step = -(-t.num_rows // parts)
    folder.mkdir()
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), str(folder / f"part-{i:03d}.parquet"))
    return str(folder)


def test_item_stream_equals_batch_ingest(spark, base, tmp_path):
    out = str(tmp_path / "items")
    got = jobs.item_response_stream_ingest(spark, base, out=out)
    assert_same(got, base, jobs.ITEM_RESPONSE_STREAM_INGEST_SQL)
    again = jobs.item_response_stream_ingest(spark, base, out=out)
    assert same_rows(rows_of(again), rows_of(got))


def test_item_stream_batches_do_not_change_result(spark, base, tmp_path):
    folder = _split_by(base, "api_responses", "requested_at", 4, tmp_path / "landing")
    out = str(tmp_path / "out")
    jobs.ingest_item_stream(spark, folder, out, files_per_batch=1)
    assert_same(jobs.ingested_items(spark, out), base, jobs.ITEM_RESPONSE_STREAM_INGEST_SQL)


def test_hourly_counts_across_batches(spark, base, tmp_path):
    folder = _split_by(base, "posts", "ingested_at", 3, tmp_path / "posts")
    out = str(tmp_path / "counts")
    jobs.count_posts_stream(spark, folder, out, files_per_batch=1)
    assert_same(jobs.hourly_counts(spark, out), base, jobs.POSTS_STREAM_HOURLY_COUNTS_SQL)


def test_listing_stream_matches_page_extraction(spark, base, tmp_path):
    folder = _split_by(base, "listing_pages", "fetched_at", 3, tmp_path / "pages")
    out = str(tmp_path / "listing")
    jobs.ingest_listing_stream(spark, folder, out, files_per_batch=1)
    got = rows_of(jobs.listing_history(spark, out))
    want = []
    for p in spark.read.parquet(f"{base}/listing_pages.parquet").filter("status = 200").collect():
        for r in listings.rooms_of_page(p.html):
            want.append((p.page_id, r["room_pos"], p.fetched_at.strftime("%Y/%m/%d"), r["address"],
                         r["station_walk"], r["rent"], r["admin_fee"], r["layout"], r["area"], r["detail_url"], False))
    from compare import _sorted
    assert same_rows(got, _sorted(want))


def _land_in_two_steps(base, table, column, folder):
    """Split ``table`` into four files by ``column``; return (folder, first half, second half)."""
    t = pq.read_table(f"{base}/{table}.parquet").sort_by(column)
    step = -(-t.num_rows // 4)
    folder.mkdir()
    parts = [t.slice(i * step, step) for i in range(4)]
    return str(folder), parts[:2], parts[2:]


def _land(folder, parts, start):
    for i, part in enumerate(parts, start):
        pq.write_table(part, f"{folder}/part-{i:03d}.parquet")


def test_item_stream_restart_neither_loses_nor_duplicates(spark, base, tmp_path):
    folder, first, second = _land_in_two_steps(base, "api_responses", "requested_at", tmp_path / "landing")
    out = str(tmp_path / "out")
    _land(folder, first, 0)
    jobs.ingest_item_stream(spark, folder, out)
    _land(folder, second, 2)
    jobs.ingest_item_stream(spark, folder, out)  # restarted from the checkpoint
    jobs.ingest_item_stream(spark, folder, out)  # nothing new: no change
    assert_same(jobs.ingested_items(spark, out), base, jobs.ITEM_RESPONSE_STREAM_INGEST_SQL)


def test_hourly_counts_state_survives_restart(spark, base, tmp_path):
    folder, first, second = _land_in_two_steps(base, "posts", "ingested_at", tmp_path / "posts")
    out = str(tmp_path / "counts")
    _land(folder, first, 0)
    jobs.count_posts_stream(spark, folder, out)
    _land(folder, second, 2)
    jobs.count_posts_stream(spark, folder, out)
    assert_same(jobs.hourly_counts(spark, out), base, jobs.POSTS_STREAM_HOURLY_COUNTS_SQL)


def test_streams_read_tables_stored_as_folders(spark, base, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for table, column in (("api_responses", "requested_at"), ("posts", "ingested_at"), ("listing_pages", "fetched_at")):
        _split_by(base, table, column, 3, root / f"{table}.parquet")
    items = jobs.item_response_stream_ingest(spark, str(root), out=str(tmp_path / "items"))
    assert_same(items, base, jobs.ITEM_RESPONSE_STREAM_INGEST_SQL)
    posts = jobs.posts_stream_hourly_counts(spark, str(root), out=str(tmp_path / "posts"))
    assert_same(posts, base, jobs.POSTS_STREAM_HOURLY_COUNTS_SQL)
    whole = jobs.listing_stream_snapshot(spark, base, out=str(tmp_path / "whole"))
    parts = jobs.listing_stream_snapshot(spark, str(root), out=str(tmp_path / "parts"))
    assert same_rows(rows_of(parts), rows_of(whole))
