"""Tables of immutable folders: reruns, replays, merges and results read earlier."""

import os

from docrecon.sources import commits
from docrecon.sources.layers import compact_table, data_files, read_table, save_rows, write_table

SCHEMA = "a long, batch_id long"


def rows(spark, *values):
    return spark.createDataFrame([(v, v // 10) for v in values], SCHEMA)


def held(spark, path):
    return sorted(r.a for r in read_table(spark, path, SCHEMA).collect())


def test_results_stay_readable_after_every_later_write(spark, scratch):
    path = scratch + "/t"
    assert read_table(spark, path, SCHEMA).count() == 0
    results = []
    for write in (lambda: write_table(rows(spark, 1, 2), path), lambda: write_table(rows(spark, 3), path),
                  lambda: write_table(rows(spark, 10), path, mode="append"), lambda: write_table(rows(spark, 20), path, number=1),
                  lambda: write_table(rows(spark, 21), path, number=1), lambda: compact_table(spark, path),
                  lambda: write_table(rows(spark, 30), path, number=2), lambda: write_table(rows(spark, 4), path)):
        write()
        results.append((read_table(spark, path, SCHEMA), held(spark, path)))
    want = [[1, 2], [3], [3, 10], [3, 10, 20], [3, 10, 21], [3, 10, 21], [3, 10, 21, 30], [4]]
    assert [now for _, now in results] == want
    assert [sorted(r.a for r in result.collect()) for result, _ in results] == want


def test_many_small_batches_become_few_files(spark, scratch):
    path = scratch + "/t"
    for i in range(12):
        write_table(rows(spark, i * 10, i * 10 + 1).repartition(2), path, number=i, table_format="orc")
    before = sorted(map(tuple, read_table(spark, path, SCHEMA, "orc").collect()))
    assert data_files(path) >= 12
    # A merge that stopped before its commit.
    save_rows(rows(spark, 99), commits.new_folder(path, 0, 11), table_format="orc")
    compact_table(spark, path, table_format="orc")
    assert data_files(path) == 1
    merges = os.listdir(path + "/merges")
    compact_table(spark, path, table_format="orc")
    assert os.listdir(path + "/merges") == merges
    # A batch that runs again after it was merged changes nothing; new ones are added.
    write_table(rows(spark, 110, 111), path, number=11, table_format="orc")
    assert sorted(map(tuple, read_table(spark, path, SCHEMA, "orc").collect())) == before
    write_table(rows(spark, 120), path, number=12, table_format="orc")
    assert read_table(spark, path, SCHEMA, "orc").count() == 25


def test_large_files_are_left_alone(spark, scratch):
    path = scratch + "/t"
    for i in range(4):
        write_table(rows(spark, i).coalesce(1), path, number=i)
    compact_table(spark, path, file_bytes=500)
    assert [(p.first, p.last) for p in commits.parts(path)] == [(0, 0), (1, 1), (2, 2), (3, 3)]
    compact_table(spark, path, file_bytes=5_000)
    assert [(p.first, p.last) for p in commits.parts(path)] == [(0, 3)] and held(spark, path) == [0, 1, 2, 3]
