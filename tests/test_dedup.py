import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute_force import decode, is_document, parse
from docrecon import queries
from docrecon.operators import dedup
from docrecon.operators.dedup import flag_seen_keys, resubmission_lag
from docrecon.sources.layers import read_table, write_table
from forms import BASE_TIME

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def python_silver(folder):
    rows = []
    for r in pq.read_table(f"{folder}/claim_files.parquet").to_pylist():
        if is_document(r["path"], r["length"]):
            text = decode(r["content"])
            if text is not None:
                rows.append({"path": r["path"], "ingested_time": r["modificationTime"], **parse(text)})
    return sorted(rows, key=lambda s: (s["ingested_time"], s["path"]))


@pytest.mark.parametrize("hot_min_rows", [100_000, 2])
def test_resubmission_lag_matches_plain_python(spark, data_dir, hot_min_rows):
    folder = f"{data_dir}/odd"
    groups = defaultdict(list)
    for s in python_silver(folder):
        groups[s["surrogate_key"]].append(s)
    expected = {}
    for rows in groups.values():
        first = rows[0]
        for n, copy in enumerate(rows[1:], start=1):
            lag = int((copy["ingested_time"] - first["ingested_time"]).total_seconds() // 1)
            expected[copy["path"]] = (first["path"], lag, n)
    silver = queries.silver_inline(spark, folder)
    got = {r.path: (r.original_path, r.lag_seconds, r.copy_number)
           for r in resubmission_lag(silver, hot_min_rows=hot_min_rows).collect()}
    assert got == expected


def test_flag_seen_keys_matches_plain_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = python_silver(folder)
    history = {s["surrogate_key"] for s in rows if s["ingested_time"] < CUTOFF}
    expected = {s["path"]: s["surrogate_key"] in history for s in rows if s["ingested_time"] >= CUTOFF}
    got = {r.path: r.seen_before for r in queries.flag_seen_keys(spark, folder).collect()}
    assert got == expected
    silver = queries.silver_inline(spark, folder)
    before = silver.ingested_time < CUTOFF
    forced = flag_seen_keys(silver.where(~before), silver.where(before), hot_min_rows=1)
    assert {r.path: r.seen_before for r in forced.collect()} == expected


@pytest.mark.parametrize("bits", [1 << 28, 1 << 10, 4])
def test_flags_do_not_depend_on_the_size_of_the_filter(spark, monkeypatch, bits):
    monkeypatch.setattr(dedup, "MOST_FILTER_BITS", bits)
    draw = random.Random(bits)
    rows = [(f"p{i:03}", BASE_TIME + dt.timedelta(minutes=draw.randrange(50)), f"k{draw.randrange(900)}") for i in range(500)]
    first = {}
    for path, at, key in rows:
        first[key] = min(first.get(key, (at, path)), (at, path))
    silver = spark.createDataFrame(rows, "path string, ingested_time timestamp, surrogate_key string").withColumn(
        "reference_no", F.lit("r"))
    found = dedup.flag_duplicates(silver).collect()
    assert {r.path: r.is_duplicate for r in found} == {path: first[key] != (at, path) for path, at, key in rows}
    assert len(found) == 500 and dedup.flag_duplicates(silver.limit(0)).count() == 0


def test_rows_of_unique_keys_stay_where_they_are(spark, scratch):
    rows = [(f"p{i}", None, f"k{max(i, 10)}", "r") for i in range(4000)]
    write_table(spark.createDataFrame(rows, "path string, ingested_time timestamp, surrogate_key string, reference_no string"), scratch)
    silver = read_table(spark, scratch)
    slots = dedup.repeated_slots(silver, F.pmod(F.xxhash64("surrogate_key"), F.lit(dedup.filter_bits(4000))))
    held = slots.select(F.sum(F.bitmap_count("_bits"))).first()[0]
    # The repeated key and the few unique ones that share a slot.
    assert 1 <= held <= 400


@pytest.mark.parametrize("hot_min_rows", [100_000, 2])
def test_hot_keys_are_counted_on_the_batch_and_only_in_large_ones(spark, scratch, monkeypatch, hot_min_rows):
    counted, count = [], dedup.key_counts
    monkeypatch.setattr(dedup, "key_counts", lambda rows, key: counted.append(rows.columns) or count(rows, key))
    rows = [(f"p{i}", BASE_TIME + dt.timedelta(minutes=i), key, "r") for i, key in enumerate(["a", "b", "a", "c", None])]
    write_table(spark.createDataFrame(rows, "path string, ingested_time timestamp, surrogate_key string, reference_no string"), scratch)
    batch = read_table(spark, scratch)
    found = dedup.flag_against(batch, spark.createDataFrame([("c",), ("d",)], "surrogate_key string"), hot_min_rows=hot_min_rows)
    assert {r.path: r.is_duplicate for r in found.collect()} == {"p0": False, "p1": False, "p2": True, "p3": True, "p4": False}
    assert found.columns == [*batch.columns, "is_duplicate"]
    assert counted == ([batch.columns] if hot_min_rows == 2 else [])


def test_resubmissions_are_flagged_like_against_any_keys(spark, scratch):
    draw = random.Random(1)
    keys = [draw.choice([None, *(f"k{n}" for n in range(60))]) for _ in range(300)]
    rows = [(f"p{i:03}", BASE_TIME + dt.timedelta(minutes=draw.randrange(20)), key, "r") for i, key in enumerate(keys)]
    write_table(spark.createDataFrame(rows, "path string, ingested_time timestamp, surrogate_key string, reference_no string"), scratch)
    batch = read_table(spark, scratch)
    seen = spark.createDataFrame([(f"k{n}",) for n in range(40, 80)], "surrogate_key string")
    found = [sorted(map(tuple, flag(batch, seen).select("path", "is_duplicate").collect()))
             for flag in (dedup.flag_resubmissions, dedup.flag_against)]
    assert found[0] == found[1] and len(found[0]) == 300
    assert sum(not duplicate for _, duplicate in found[0]) == len({key for key in keys if key is None or int(key[1:]) < 40})
