from tidewater.sources.inserts import insert_records


def _rows(df):
    return sorted((r["id"], r["name"], r["inserted"], r["error"]) for r in df.collect())


def test_each_record_has_an_outcome_and_accepted_ones_are_sent_once(spark, tmp_path):
    log, store = str(tmp_path / "sent"), str(tmp_path / "store")
    records = spark.createDataFrame([(i, None if i % 5 == 0 else f"n{i}") for i in range(40)], "id long, name string")

    def note(records):
        with open(log, "a") as fh:
            fh.write("".join(f"{r['id']} {len(records)}\n" for r in records))

    def strict():  # made-up system: no record without a name, and it breaks down on record 7
        def write(batch):
            note(batch)
            if any(r["id"] == 7 for r in batch):
                raise ConnectionError("gone")
            return ["name missing" if r["name"] is None else None for r in batch]
        return write

    def lenient():
        return lambda batch: note(batch) or [None] * len(batch)

    first = _rows(insert_records(records, "id", strict, store, batch_size=3))
    sent = [tuple(map(int, line.split())) for line in open(log)]
    assert sorted(i for i, _ in sent) == list(range(40)) and max(n for _, n in sent) <= 3
    failed = [r for r in first if r[3] == "ConnectionError: gone"]
    assert 7 in [r[0] for r in failed] and len(failed) <= 3
    assert all(r[2] == (r[3] is None) and (r in failed or r[2] == (r[1] is not None)) for r in first)
    open(log, "w").close()
    again = _rows(insert_records(records, "id", lenient, store))
    assert [r[0] for r in again] == list(range(40)) and all(r[2] and r[3] is None for r in again)
    assert sorted(int(line.split()[0]) for line in open(log)) == [r[0] for r in first if not r[2]]
